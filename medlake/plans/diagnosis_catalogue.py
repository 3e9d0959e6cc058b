"""The diagnosis catalogue flattened with its chapter, group and sub-group labels.

Each diagnosis code carries the codes of its chapter, group and sub-group;
each level's label lives in its own small catalogue keyed by the growing
prefix of those codes (chapter; chapter and group; chapter, group and
sub-group).  The levels are bounded classification tables, broadcast after
a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.operators.joins import lookup_join

CHAPTER_KEY = ["edxcapcod"]
GROUP_KEY = ["edxcapcod", "edxgpocod"]
SUBGROUP_KEY = ["edxcapcod", "edxgpocod", "edxsgpcod"]


def _level(df: DataFrame, key: list[str], label: str, alias: str) -> DataFrame:
    return df.select(*[F.col(k).alias(f"__{alias}_{k}") for k in key],
                     F.col(label).alias(alias))


def flatten_hierarchy(diagnoses: DataFrame, chapters: DataFrame, groups: DataFrame,
                      subgroups: DataFrame) -> DataFrame:
    """``diagcod``, ``diagdes`` and the chapter, group and sub-group labels of every code.

    Left joins: a code whose level is missing keeps a NULL label, and a
    level key listed twice in its catalogue yields two rows, as in SQL.
    """
    out = diagnoses.select("diagcod", "diagdes", *SUBGROUP_KEY)
    for df, key, label, alias in ((chapters, CHAPTER_KEY, "edxcapdes", "cap"),
                                  (groups, GROUP_KEY, "edxgpodes", "gpo"),
                                  (subgroups, SUBGROUP_KEY, "edxsgpdes", "sgp")):
        lvl = _level(df, key, label, alias)
        test = None
        for k in key:
            t = out[k] == lvl[f"__{alias}_{k}"]
            test = t if test is None else test & t
        out = lookup_join(out, lvl, test).drop(*[f"__{alias}_{k}" for k in key])
    return out.select("diagcod", "diagdes", F.col("cap").alias("edxcapdes"),
                      F.col("gpo").alias("edxgpodes"), F.col("sgp").alias("edxsgpdes"))
