"""Boilerplate lines: lines that many different sites share are kept once in the corpus.

For each distinct line a HyperLogLog sketch counts the sites it occurs on;
sketches merge by aggregation, so a line on every page costs one sketch per
task. Where the estimate is too near the number of sites asked for to be sure,
the sites are counted exactly. Lines on enough sites are removed everywhere but
at their first occurrence (by doc_id, then place in the text), so nothing is
lost from the corpus as a whole.

The longer a line, the less likely two sites wrote it by chance, so the number
of sites asked for falls with its length: ``min_sites`` up to ``SHORT``
characters, half of that at twice the length, and so on down to two. With the
default of 10, that is two sites from 100 characters on, which every passage of
over 50 words has.

Lines are compared without outer white space, line ends of any kind included; every line counts, however short, but
for blank ones, which always stay. A null text stays null, a null site counts
as none, and a text may end up empty. Rows with equal doc_id are treated as one
document if their texts are equal, else each by itself.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.text import trimmed
from vitrine.session import materialize

LOG_REGISTERS = 8
#: Three standard errors of a sketch with that many registers.
DOUBT = 3 * 1.04 / 2 ** (LOG_REGISTERS / 2)
#: Lines of up to so many characters need the full number of sites.
SHORT = 20


def text_lines(docs: DataFrame, site: str, min_sites: int) -> DataFrame:
    """(doc_id, text_hash, site, place, line, needed): a row for each line that isn't blank, the line as a hash.

    ``needed`` is the number of sites from which on a line of that length is boilerplate.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col(site).cast("string").alias("site"),
                        F.posexplode(F.split("text", "\n")).alias("place", "line"))
    line = trimmed(F.col("line"))
    by_length = F.greatest(F.ceil(F.lit(min_sites * SHORT) / F.length(line)), F.lit(2))
    return (lines.where(F.col("line").rlike(r"(?U)\S"))
            .select("doc_id", "text_hash", "site", "place", F.xxhash64(line).alias("line"),
                    F.least(by_length, F.lit(min_sites)).cast("int").alias("needed")))


def boilerplate_lines(lines: DataFrame) -> DataFrame:
    """(line, first): lines on at least as many sites as they need, with where each occurs first."""
    spread = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(LOG_REGISTERS)).alias("sites"),
                                       F.min("needed").alias("needed"),
                                       F.min(F.struct("doc_id", "text_hash", "place")).alias("first"))
    spread = spread.select("line", "needed", "first", F.hll_sketch_estimate("sites").alias("sites"))
    common = materialize(spread.where(F.col("sites") >= F.col("needed") * (1 - DOUBT)), "common-lines")
    sure = F.col("sites") > F.col("needed") * (1 + DOUBT)
    counted = (lines.join(common.where(~sure).select("line"), "line", "left_semi")
               .groupBy("line", "site").agg(F.lit(1).alias("one"))
               .groupBy("line").agg(F.count("site").alias("exact")))
    return common.where(sure).select("line", "first").unionByName(
        common.where(~sure).join(counted, "line").where("exact >= needed").select("line", "first"))


@F.pandas_udf(T.StringType())
def without_lines(texts: pd.Series, places: pd.Series) -> pd.Series:
    """Each text without the lines at the given places; null where the text is null."""
    def rest(text: str, gone: set[int]) -> str:
        return "\n".join([line for place, line in enumerate(text.split("\n")) if place not in gone])

    return pd.Series([None if text is None else rest(text, set(gone)) for text, gone in zip(texts, places)], dtype=object)


def remove_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = 10, removed: str = "n_lines_removed"
                        ) -> DataFrame:
    """All documents, their ``text`` without boilerplate lines.

    The column ``removed`` says how many went; one that had that name before is replaced.
    """
    lines = text_lines(docs, site, min_sites)
    shared = boilerplate_lines(lines)
    here = F.struct("doc_id", "text_hash", "place")
    gone = (lines.join(shared, "line").where(~here.eqNullSafe(F.col("first")))
            .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text"))
            .agg(F.collect_set("place").alias("_places")))
    joined = docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text")), "left")
    touched = F.col("_places").isNotNull()
    cleaned = F.when(touched, without_lines(F.when(touched, F.col("text")), "_places")).otherwise(F.col("text"))
    return joined.select(*[cleaned.alias("text") if name == "text" else docs[name] for name in docs.columns if name != removed],
                         F.when(touched, F.size("_places")).otherwise(0).alias(removed))
