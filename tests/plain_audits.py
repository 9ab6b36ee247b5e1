"""Naive pandas reference implementations of the audits, for small real and synthetic tables."""

import csv
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd

from tests.support import ks_gap, tv_gap


def read_csv_folder(folder, numeric_columns=()):
    """Read a release with the standard CSV reader. All its files must have the same header."""
    headers, records = set(), []
    for part_path in Path(folder).glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file, strict=True)
        headers.add(tuple(header))
        records += rows
    [header] = headers
    df = pd.DataFrame(records, columns=header)
    return df.astype({name: float for name in numeric_columns if name in header})


def get_numeric_columns(df):
    return list(df.select_dtypes("number").columns)


def filled(df):
    medians = df[get_numeric_columns(df)].median()
    return df.fillna(dict.fromkeys(df.columns, "Unknown") | dict(medians))


def js_quality(real, synthetic):
    fidelities = []
    for name in real.columns:
        samples = [real[name].dropna(), synthetic[name].dropna()]
        if name in get_numeric_columns(real):
            lo, hi = pd.concat(samples).agg(["min", "max"])
            if lo == hi:
                continue
            bins = [
                np.minimum(19, np.floor((x - lo) * 20 / (hi - lo))).astype(int)
                for x in samples
            ]
            weights = [
                np.bincount(x, minlength=20) / (len(x) * (hi - lo) / 20) for x in bins
            ]
        else:
            weights = (
                pd.concat([x.value_counts() for x in samples], axis=1)
                .fillna(0)
                .T.values
            )
        p, q = ((weight + 1e-10) / (weight + 1e-10).sum() for weight in weights)
        divergence = (
            p * np.log2(2 * p / (p + q)) + q * np.log2(2 * q / (p + q))
        ).sum() / 2
        fidelities.append(1 - round(abs(divergence) ** 0.5, 4))
    return np.mean(fidelities or [0])


def quality_report(real, synthetic):
    def get_joint_bins(df, pair):
        return pd.Series(
            list(zip(*(discretize(df, name).astype(str) for name in pair)))
        )

    def discretize(df, name):
        if name not in numeric_columns:
            return df[name].fillna("no value")
        lo, hi = real[name].min(), real[name].max()
        return (
            np.floor((df[name] - lo) * 10 / (hi - lo)).clip(0, 9).fillna(-1).astype(int)
        )

    def score_pair_trend(a, b):
        if a in numeric_columns and b in numeric_columns:
            return 1 - abs(real[a].corr(real[b]) - synthetic[a].corr(synthetic[b])) / 2
        return 1 - tv_gap(
            get_joint_bins(real, (a, b)), get_joint_bins(synthetic, (a, b))
        )

    numeric_columns = get_numeric_columns(real)
    shape_scores = [
        1 - (ks_gap if x in numeric_columns else tv_gap)(real[x], synthetic[x])
        for x in real.columns
    ]
    return (
        np.mean(shape_scores)
        + np.mean([score_pair_trend(*pair) for pair in combinations(real.columns, 2)])
    ) / 2


def copy_risk(real, synthetic):
    matches = np.ones((len(synthetic), len(real)), bool)
    for name in real.columns:
        synthetic_values = synthetic[name].to_numpy()[:, None]
        real_values = real[name].to_numpy()
        matches &= (
            abs(real_values - synthetic_values) <= 0.01 * abs(synthetic_values)
            if name in get_numeric_columns(real)
            else synthetic_values == real_values
        )
    return 100 * matches.any(axis=1).mean()


def proximity_risk(real, synthetic):
    if not get_numeric_columns(real):
        return None
    a, b = (
        df[get_numeric_columns(real)].fillna(0).to_numpy(float)
        for df in (real, synthetic)
    )
    span = np.where(np.ptp(a, axis=0) > 0, np.ptp(a, axis=0), 1)
    a, b = (np.unique(a, axis=0) - a.min(axis=0)) / span, (b - a.min(axis=0)) / span
    return 100 * np.mean(
        [np.linalg.norm(a - point, axis=1).min() <= 0.1 for point in b]
    )


def bias_score(df, label, sensitive_columns):
    sensitive_columns = [name for name in sensitive_columns if name in df.columns]
    if label not in df.columns or not sensitive_columns:
        return None
    valid_df = df.dropna(subset=sensitive_columns)
    is_positive, ratios = valid_df[label] == df[label].mode().min(), []
    for name in sensitive_columns:
        groups = is_positive.groupby(valid_df[name]).agg(["mean", "size"])
        ratios += list(
            (groups["mean"][groups["size"] >= 5] / is_positive.mean()).round(4)
        )
    return np.mean([abs(1 - ratio) for ratio in ratios] or [0])
