"""Prepare a text corpus for training language models: filter, deduplicate, mask, pack and shard."""

from cohortsmith.llm.conversations import ConversationRepair
from cohortsmith.llm.decontamination import (
    MatchSettings,
    drop_leaks,
    find_leaks,
    mark_leaks,
)
from cohortsmith.llm.edit_search import EditCosts
from cohortsmith.llm.jaccard import JaccardJoin, drop_near_duplicates
from cohortsmith.llm.learning import SampleLimits
from cohortsmith.llm.line_rules import CleaningRules, apply_line_rules, clean_lines
from cohortsmith.llm.minhash import JoinSettings
from cohortsmith.llm.packing import assemble, pack
from cohortsmith.llm.periodic import longest_run, periodic_runs
from cohortsmith.llm.pii import PiiDetector
from cohortsmith.llm.quality import QualityClassifier
from cohortsmith.llm.sharding import Feistel, assign_shards, write_shards
from cohortsmith.llm.substrings import RepeatGraph
from cohortsmith.llm.token_counts import count_tokens, pre_token_table, read_vocabulary
from cohortsmith.llm.tokenizing import token_pieces
from cohortsmith.llm.toxicity import ToxicityClassifier, calibrate, flag_toxic
from cohortsmith.llm.winnowing import (
    fingerprint_text,
    likeness,
    shared_positions,
    winnow,
)

__all__ = [
    "CleaningRules",
    "ConversationRepair",
    "EditCosts",
    "Feistel",
    "JaccardJoin",
    "JoinSettings",
    "MatchSettings",
    "PiiDetector",
    "QualityClassifier",
    "RepeatGraph",
    "SampleLimits",
    "ToxicityClassifier",
    "apply_line_rules",
    "assemble",
    "assign_shards",
    "calibrate",
    "clean_lines",
    "count_tokens",
    "drop_leaks",
    "drop_near_duplicates",
    "find_leaks",
    "fingerprint_text",
    "flag_toxic",
    "likeness",
    "longest_run",
    "mark_leaks",
    "pack",
    "periodic_runs",
    "pre_token_table",
    "read_vocabulary",
    "shared_positions",
    "token_pieces",
    "winnow",
    "write_shards",
]
