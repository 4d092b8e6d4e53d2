"""Replacing personal data with surrogates, so that texts still read naturally but identify nobody.

One entity gets one surrogate throughout the corpus, however it is written, and different entities get different ones.
No surrogate is a value of its kind that the corpus really holds. Only built-in functions are used.

Whoever has the key can test guesses against the surrogates. Query plans, and so event logs, hold its equivalent.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.documents import join_findings, document_key, unpack_rows
from tierlake.llm.entities import normalize_mention, mention_pattern, extract_mentions
from tierlake.llm.expressions import interleave_text
from tierlake.llm.surrogates import surrogate, format_like_mention
from tierlake.sources.workspace import ScratchDir, scratch


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Every row with a rewritten ``text``, and its ``surrogates`` in order, each with its ``kind`` and ``text``.

    Texts without personal data, empty and null ones among them, stay as they are. Equal texts are rewritten alike,
    whatever their ids. Of entities that draw the same surrogate, the first in text order gets it and the others draw
    again. A given name that is not listed has the gender that titles give it most often, and on a tie is female. The
    tables that hold real values are deleted before this returns.
    """
    found = docs.select(
        document_key(),
        F.posexplode(extract_mentions(F.col("text"))).alias("position", "found"),
    )
    located = found.select("key", "position", "found.*")
    with scratch(docs.sparkSession, "entities") as work:
        mentions = work.store(
            located.select("*", F.inline(F.array(normalize_mention(F.col("mention")))))
        )
        assigned = mentions.join(
            assign_surrogates(mentions, key, work), ["kind", "value"]
        )
        written = format_like_mention(
            *map(F.col, ("mention", "kind", "value", "surrogate"))
        ).alias("text")
        in_order = F.sort_array(
            F.collect_set(F.struct("position", F.struct("kind", written).alias("new")))
        )["new"]
        by_document = assigned.groupBy("key").agg(in_order.alias("new"))
        replacements = ScratchDir(docs.sparkSession, "surrogates").store(by_document)

    text = F.col("row.text")
    rewritten = interleave_text(F.split(text, mention_pattern(text)), F.col("new.text"))
    return unpack_rows(
        join_findings(docs, replacements),
        text=F.when(F.isnull("new"), text).otherwise(rewritten),
        surrogates=F.coalesce("new", F.array()),
    )


def assign_surrogates(mentions: DataFrame, key: bytes, work: ScratchDir) -> DataFrame:
    """A distinct ``surrogate`` for each distinct ``kind`` and ``value``, of its mentions' commonest ``gender``.

    Only entities that collide draw again.
    """
    lead = F.sum(
        F.when(F.col("gender") == "female", 1).when(F.col("gender") == "male", -1)
    )
    gender = F.when(lead >= 0, "female").when(lead < 0, "male").alias("gender")
    entities, n_open = work.store_measured(
        mentions.groupBy("kind", "value").agg(gender), F.count("*")
    )
    real = entities.selectExpr("kind", "value", "value AS surrogate")
    settled = real.limit(0)
    for attempt in count():
        if not n_open:
            return settled
        drawn = surrogate(
            F.col("kind"), F.col("value"), F.col("gender"), key, attempt
        ).alias("surrogate")
        proposals = entities.join(settled, ["kind", "value"], "left_anti").select(
            "kind", "value", drawn
        )
        taken = real.union(settled).withColumn("value", F.lit(None))
        claims = proposals.union(taken).groupBy("kind", "surrogate")
        winners = claims.agg(
            F.min("value").alias("value"), F.every(F.isnotnull("value")).alias("free")
        ).where("free")
        won, n_won = work.store_measured(winners.select(real.columns), F.count("*"))
        settled = settled.union(won)
        n_open = n_open - n_won
