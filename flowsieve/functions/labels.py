"""Class-name normalisation and binary labels.

Only the space character U+0020 is trimmed (Spark's ``trim``), so a benign label padded with
a tab or a no-break space stays distinct from 'benign' and counts as an attack. Keeping that
rule makes labels comparable with earlier labelled data; ``label_conflicts`` lists the rows
it affects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BENIGN = "benign"


def attack_type(raw: str | Column = "class_label") -> Column:
    """The raw class text with U+0020 trimmed from both ends, lower-cased. NULL stays NULL."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.lower(F.trim(c))


def attack_label(normalised: str | Column = "attack_type", negative: str = BENIGN) -> Column:
    """0 when the normalised name equals ``negative``, else 1 (unknown names and NULL give 1)."""
    c = F.col(normalised) if isinstance(normalised, str) else normalised
    return F.when(c == F.lit(negative), F.lit(0)).otherwise(F.lit(1)).cast("int")


def one_vs_rest_label(raw: str | Column = "class_label", positive: str = "Syn") -> Column:
    """1 when the raw text equals ``positive`` exactly (no trimming or case folding), else 0."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.when(c == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).cast("int")
