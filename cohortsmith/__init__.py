"""Generate synthetic versions of large tables on Spark and audit them against the source data."""

import sys

from pyspark import cloudpickle

from cohortsmith.catalog import CatalogReport, synthesize_catalog
from cohortsmith.generators.copula import GaussianCopula
from cohortsmith.generators.grouped import GroupedCopulas
from cohortsmith.operators.audit import AuditMethods, ReleasePlan, audit_plans
from cohortsmith.operators.cleaning import clean
from cohortsmith.operators.copies import CopyIndex, privacy_risk
from cohortsmith.operators.fairness import BiasAudit
from cohortsmith.operators.namespace import Namespace
from cohortsmith.operators.noise import LaplaceNoise
from cohortsmith.operators.pair import TablePair
from cohortsmith.operators.quality import fidelity_ranking, quality_report
from cohortsmith.session import build_session
from cohortsmith.sites import SiteSettings, synthesize_exports, synthesize_sites

__version__ = "0.3.0"
__all__ = [
    "AuditMethods",
    "BiasAudit",
    "CatalogReport",
    "CopyIndex",
    "GaussianCopula",
    "GroupedCopulas",
    "LaplaceNoise",
    "Namespace",
    "ReleasePlan",
    "SiteSettings",
    "TablePair",
    "audit_plans",
    "build_session",
    "clean",
    "fidelity_ranking",
    "privacy_risk",
    "quality_report",
    "synthesize_catalog",
    "synthesize_exports",
    "synthesize_sites",
]

# Pickle worker-side code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
