"""Per-site generator fitting, noised releases and audits, scaled to thousands of sites.

Sites are independent: each site's medians, train/test split, copula, noise scales and audit
metrics depend only on its own records. Each step processes all sites together, except for writing
releases, which takes one pass per distinct set of populated columns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortsmith import defaults
from cohortsmith.functions.numeric import to_wide_decimal
from cohortsmith.functions.sql import aggregate, array, with_expressions, text
from cohortsmith.generators.grouped import SHARD_ROWS, CopulaStore, GroupedCopulas
from cohortsmith.operators.audit import audit_groups
from cohortsmith.operators.columns import ColumnKinds, infer_column_kinds
from cohortsmith.operators.grouping import (
    null_safe_join,
    join_skewed,
    checkpoint_and_measure,
)
from cohortsmith.operators.namespace import Namespace
from cohortsmith.operators.noise import LaplaceNoise, validate_epsilon
from cohortsmith.operators.pair import TablePair, cast_by_kind
from cohortsmith.operators.quantiles import exact_quantiles
from cohortsmith.operators.splitting import (
    check_train_fraction,
    train_quota,
    train_test_split,
)
from cohortsmith.session import run_concurrently
from cohortsmith.sources.exports import Exports
from cohortsmith.sources.releases import ReleaseSet
from cohortsmith.storage import materialize, new_scratch_path, save_table

MIN_RECORDS = 2


@dataclass(frozen=True)
class SiteSettings:
    """Settings shared by all sites.

    Each copula is fitted on ``train_fraction`` of a site's records, with about ``shard_rows`` rows
    per task. Each site spends the privacy budget ``epsilon`` on its populated numeric columns, and
    negative results are clipped to 0 except in the ``signed`` columns. The bias audit evaluates
    ``label`` by the ``sensitive`` columns.
    """

    train_fraction: float = defaults.TRAIN_FRACTION
    epsilon: float = defaults.EPSILON
    signed: Sequence[str] = ()
    label: str = defaults.LABEL_COLUMN
    sensitive: Sequence[str] = defaults.SENSITIVE_COLUMNS
    force_retrain: bool = False
    seed: int = defaults.SEED
    shard_rows: int = SHARD_ROWS

    def __post_init__(self) -> None:
        validate_epsilon(self.epsilon)
        check_train_fraction(self.train_fraction)


def synthesize_exports(
    exports: Exports,
    settings: SiteSettings = SiteSettings(),
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Run :func:`synthesize_sites` on the latest valid export of each ``file_path``.

    Files and records that fail to load are written to ``<output_dir>/quarantine``.
    """
    output_dir = output_dir or new_scratch_path(exports.headers.sparkSession, "sites")
    by = "file_path"
    key = ["record_no"]
    paths_df = exports.headers.select("file_path")
    records_df = exports.current().load(f"{output_dir}/quarantine", [by, *key])
    return synthesize_sites(
        records_df, by, key, settings, output_dir, store_dir, paths_df
    )


def synthesize_sites(
    records_df: DataFrame,
    by: str,
    key: Sequence[str],
    settings: SiteSettings = SiteSettings(),
    output_dir: str | None = None,
    store_dir: str | None = None,
    expected_sites_df: DataFrame | None = None,
) -> DataFrame:
    """Publish as many noised rows per site as it has records, and return them with ``sample_id``.

    ``records_df`` is any flat table. Column ``by`` identifies the site, and ``key`` identifies a
    record within it. A column that is entirely null for a site stays null and is omitted from that
    site's files. Other nulls are imputed with the site's median or a constant.

    Under ``output_dir``, ``releases`` is a :class:`ReleaseSet`, and ``reports`` contains
    ``audits``, ``privacy_budget``, ``generators`` (fitted or reused) and ``skipped_sites``.
    A site with insufficient training data is skipped and its previous release is withdrawn; this
    includes sites in ``expected_sites_df`` with no records. Other absent sites keep their releases.

    Copulas are saved in ``store_dir``, which defaults to ``<output_dir>/generators``. A copula is
    refitted only if its records or settings have changed.
    """
    output_dir = output_dir or new_scratch_path(records_df.sparkSession, "sites")
    namespace = Namespace.of(records_df.columns)
    site_col, *key_cols = namespace.required([by, *key])
    aliased_df = namespace.hide(records_df)
    kinds = infer_column_kinds(aliased_df, [site_col, *key_cols])
    job = _SiteSynthesizer(
        namespace, kinds, site_col, (site_col, *key_cols), settings, output_dir
    )
    # Each input schema needs its own copula store.
    schema_hash = hashlib.sha256(repr(records_df.dtypes).encode()).hexdigest()[:16]
    store = CopulaStore(
        f"{store_dir or f'{output_dir}/generators'}/by-site-{schema_hash}", site_col
    )
    aliased_sites_df = (
        None if expected_sites_df is None else namespace.hide(expected_sites_df)
    )
    return job.run(cast_by_kind(aliased_df, kinds), aliased_sites_df, store)


@dataclass(frozen=True)
class _SiteSynthesizer:
    """Implements the steps of :func:`synthesize_sites` on the aliased columns."""

    namespace: Namespace
    kinds: ColumnKinds
    site: str
    key: tuple[str, ...]
    settings: SiteSettings
    output_dir: str

    def run(
        self,
        records_df: DataFrame,
        expected_sites_df: DataFrame | None,
        store: CopulaStore,
    ) -> DataFrame:
        stats_df = materialize(
            store.mark_saved(self._facts(records_df, expected_sites_df))
        )
        eligible_df, skipped_df = stats_df.filter("reason IS NULL"), stats_df.filter(
            "reason IS NOT NULL"
        )
        imputed_df = materialize(self._filled(records_df, eligible_df))
        eligible_df = with_expressions(
            eligible_df, is_saved=f"is_saved AND NOT {self.settings.force_retrain}"
        )
        copulas = self._copulas(imputed_df, eligible_df.filter("NOT is_saved"), store)
        sample_sizes_df = eligible_df.withColumnRenamed("n_records", "n_samples")
        sampled_df = materialize(copulas.sample(sample_sizes_df, self.settings.seed))

        numeric_cols = self.kinds.numbers
        epsilon = self.settings.epsilon
        noise = LaplaceNoise.calibrate(
            sampled_df, numeric_cols, epsilon, [self.site], skip_empty=True
        )
        noised_df = noise.apply(
            sampled_df, [self.site, "sample_id"], signed=self.settings.signed
        )
        layout_expr = _column_layout_expr(
            array(f"{name} IS NOT NULL" for name in self.kinds.names)
        )
        partitioned_df = materialize(
            with_expressions(noised_df.drop("epsilon"), layout=layout_expr), ["layout"]
        )
        released_df = partitioned_df.drop("layout")

        action_expr = "IF(is_saved, 'reused', 'fitted') AS action"
        report_builders = {
            "audits": partial(self._audits, imputed_df, released_df),
            "privacy_budget": noise.budget,
            "generators": lambda: eligible_df.selectExpr(
                self.site, "n_records", "train_rows", action_expr
            ),
            "skipped_sites": lambda: skipped_df.select(
                self.site, "n_records", "reason"
            ),
        }

        def write_report(name: str) -> None:
            save_table(
                self.namespace.reveal(report_builders[name]()),
                f"{self.output_dir}/reports/{name}",
            )

        publish = partial(self._publish, partitioned_df, eligible_df, skipped_df)
        run_concurrently(
            records_df.sparkSession,
            publish,
            *(partial(write_report, name) for name in report_builders),
        )
        return self.namespace.reveal(released_df)

    def _facts(
        self, records_df: DataFrame, expected_sites_df: DataFrame | None
    ) -> DataFrame:
        """Compute each site's row count, ``kept`` flags, medians, fingerprint and skip reason."""
        columns = self.kinds.names
        site_cols = [self.site]
        settings = self.settings
        hash_args = ", ".join(f"{name} IS NULL, {name}" for name in columns)
        stats_df = aggregate(
            records_df,
            site_cols,
            n_records="count(*)",
            kept=array(f"count({name}) > 0" for name in columns),
            content=f"sum({to_wide_decimal(f'xxhash64({hash_args})')})",
        )
        if expected_sites_df is not None:
            missing_df = null_safe_join(
                expected_sites_df.distinct(), stats_df, site_cols, "left_anti"
            )
            stats_df = stats_df.unionByName(
                with_expressions(missing_df, n_records="0L"), allowMissingColumns=True
            )
        median_map_expr = (
            "map_from_entries(collect_list(struct(column_name, quantile)))"
        )
        medians_df = exact_quantiles(records_df, self.kinds.numbers, [50], site_cols)
        fit_params = text(
            f"{settings.train_fraction}/{settings.seed}/{settings.shard_rows}"
        )
        train_rows = train_quota("n_records", settings.train_fraction)
        return with_expressions(
            null_safe_join(
                stats_df,
                aggregate(medians_df, site_cols, medians=median_map_expr),
                site_cols,
                "left",
            ),
            fingerprint=f"concat_ws('/', {fit_params}, n_records, content)",
            train_rows=train_rows,
            reason=f"""CASE WHEN n_records = 0 THEN 'no_records'
                WHEN n_records < {MIN_RECORDS} OR {train_rows} = 0 THEN 'too_few_records'
                WHEN NOT array_contains(kept, true) THEN 'no_values' END""",
        )

    def _filled(self, records_df: DataFrame, eligible_df: DataFrame) -> DataFrame:
        fill_exprs = (
            (
                f"medians[{text(name)}]"
                if name in self.kinds.numbers
                else f"IF(kept[{index}], {text(defaults.UNKNOWN)}, NULL)"
            )
            for index, name in enumerate(self.kinds.names)
        )
        imputed_exprs = (
            f"nvl({name}, {fill}) AS {name}"
            for name, fill in zip(self.kinds.names, fill_exprs)
        )
        site_stats = checkpoint_and_measure(
            eligible_df.select(self.site, "kept", "medians")
        )
        return join_skewed(records_df, site_stats, [self.site]).selectExpr(
            *self.key, *imputed_exprs
        )

    def _copulas(
        self, imputed_df: DataFrame, changed_df: DataFrame, store: CopulaStore
    ) -> GroupedCopulas:
        """Split and fit only the changed sites, and return the copulas for all sites."""
        settings, site_cols = self.settings, [self.site]
        refit_df = join_skewed(
            imputed_df,
            checkpoint_and_measure(changed_df.select(self.site)),
            site_cols,
            "semi",
        )
        split_df = train_test_split(
            refit_df, self.key, settings.train_fraction, settings.seed, site_cols
        )
        train_df = split_df.filter("split = 'train'")
        fitted_copulas = GroupedCopulas.fit(
            train_df, self.kinds, self.site, self.key, settings.shard_rows
        )
        return store.update(fitted_copulas, changed_df)

    def _publish(
        self, partitioned_df: DataFrame, eligible_df: DataFrame, skipped_df: DataFrame
    ) -> None:
        """Write the releases in one pass per column ``layout``, and commit them together."""
        tables = []
        for layout, column_mask in (
            eligible_df.selectExpr(_column_layout_expr("kept"), "kept")
            .distinct()
            .collect()
        ):
            columns = compress(self.kinds.names, column_mask)
            layout_df = partitioned_df.filter(col("layout") == layout).select(
                self.site, *columns
            )
            tables.append(self.namespace.reveal(layout_df))
        releases = ReleaseSet(
            partitioned_df.sparkSession, f"{self.output_dir}/releases", "site"
        )
        releases.publish(*tables, withdrawn=skipped_df.select(self.site).toDF("site"))

    def _audits(self, imputed_df: DataFrame, released_df: DataFrame) -> DataFrame:
        label = self.settings.label
        sensitive_cols = self.namespace.present(self.settings.sensitive)
        pair = TablePair.align(imputed_df, released_df)
        key = [self.site, "sample_id"]
        return audit_groups(
            pair, key, self.site, self.namespace.aliases.get(label), sensitive_cols
        )


def _column_layout_expr(mask_expr: str) -> str:
    """Return a SQL expression that hashes an array of per-column flags into a layout ID."""
    return f"xxhash64({mask_expr})"
