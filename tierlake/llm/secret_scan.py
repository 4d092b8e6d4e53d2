"""Secret scanning with high-recall regexes and a random forest that filters out false positives.

The forest is trained on labelled findings. Its features include a candidate's length, character class transitions,
dictionary coverage, document path and surrounding words. The model is compiled into a single column expression,
so a scan is one pass of built-in functions with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.documents import packed, unpack_rows
from tierlake.llm.expressions import insertion_offsets, interleave_text, let
from tierlake.llm.trees import Tree, bounded_sample, train_forest
from tierlake.sources.workspace import scratch

_CANDIDATE_PATTERN = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*+-----END [A-Z ]{0,20}PRIVATE KEY-----",
        # The value in an assignment, or the password in a URL.
        r"""(?<=[=:] ?["']?)(?!//)[^\s"'=:@,;]{8,}+={0,2}""",
        # A long run of characters typical of keys and tokens.
        r"(?<![\w+/-])[\w+/-]{16,}+(?:\.[\w+/-]{8,}+){0,4}={0,2}",
    ]
)
_CONTEXT_CHARS = 48
_FRAGMENT_PATTERN = "(?=([a-z]{4}))"

# Keywords that indicate a secret, a harmless identifier, a placeholder, a sample file path or a config file path.
_SECRET_WORDS = "auth bearer credential key pass pwd secret token".split()
_IDENTIFIER_WORDS = (
    "build checksum commit digest etag hash id md revision sha uuid version".split()
)
_PLACEHOLDER_WORDS = "change dummy example fake here placeholder redacted replace sample test your".split()
_SAMPLE_PATHS = "doc example fixture mock readme sample spec test".split()
_CONFIG_PATHS = "config credential deploy env properties secret settings".split()

_SEQUENTIAL_TRIGRAMS = [
    alphabet[i : i + 3]
    for alphabet in (string.digits, string.ascii_lowercase)
    for i in range(len(alphabet) - 2)
]


@dataclass(frozen=True)
class ForestSettings:
    """Training settings. ``max_findings`` caps the labelled sample used to fit the forest and its dictionary."""

    max_findings: int = 20_000
    dictionary_size: int = 2_000
    n_trees: int = 24
    max_depth: int = 7
    min_leaf_rows: int = 2
    seed: int = 0


@dataclass(frozen=True)
class SecretForest:
    """A trained classifier. ``dictionary`` holds the most frequent letter 4-grams, so it also covers compound words."""

    dictionary: tuple[str, ...]
    trees: tuple[Tree, ...]


def candidates(text: Column) -> Column:
    """Extract candidate secrets, each with its ``start`` offset, ``value`` and the context ``before`` and ``after``.

    These are the findings to label for :func:`train_secret_forest`. Empty or null text yields no candidates.
    """
    return _split_on_candidates(text).candidates


def train_secret_forest(
    findings: DataFrame, settings: ForestSettings = ForestSettings()
) -> SecretForest:
    """Train a random forest on findings with the columns ``path``, ``before``, ``value``, ``after`` and ``is_secret``.

    Findings without a value or label are dropped, other nulls are treated as empty strings, and duplicates count once.
    If there are no findings, the forest classifies every candidate as a secret.
    """
    finding = F.struct(
        *(
            F.coalesce(name, F.lit("")).alias(name)
            for name in ("before", "value", "after")
        )
    )
    valid_findings = findings.where("value != '' AND is_secret IS NOT NULL")
    labelled = valid_findings.select(
        "path", finding, F.col("is_secret").cast("double")
    ).toDF("path", "finding", "label")
    with scratch(findings.sparkSession, "secret-scan") as scratch_dir:
        sample, n_rows = scratch_dir.store_measured(
            bounded_sample(labelled, settings.max_findings), F.count("*")
        )
        dictionary = _build_dictionary(sample, settings.dictionary_size)
        if not n_rows:
            return SecretForest(dictionary, (Tree(1.0),))
        features = _extract_features(F.col("finding"), F.col("path"), dictionary)
        examples = scratch_dir.store(sample.select(features.alias("features"), "label"))
        trees = train_forest(
            examples,
            settings.n_trees,
            settings.max_depth,
            settings.min_leaf_rows,
            settings.seed,
        )
    return SecretForest(dictionary, tuple(trees))


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: Column | None = None,
    threshold: float = 0.5,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Mask the secrets in ``text`` and add ``n_candidates`` and ``secrets`` columns to every row.

    A secret is a candidate whose ``score`` is at least the threshold. Only its score, ``length`` and ``start`` offset
    are reported, never its value. Empty and null texts are unchanged, a null path is treated as empty, and each row
    is scored independently.
    """
    path = F.lit("") if path is None else path.cast("string")
    vote_sum_sql = " + ".join(tree.sql("f") for tree in forest.trees)
    matches = F.col("cut.candidates")
    gaps = F.col("cut.gaps")
    scored = (
        packed(
            docs, _split_on_candidates(F.col("text")).alias("cut"), path.alias("path")
        )
        .withColumn(
            "features",
            F.transform(
                matches,
                lambda match: _extract_features(
                    match, F.col("path"), forest.dictionary
                ),
            ),
        )
        .withColumn(
            "scores",
            F.expr(f"transform(features, f -> ({vote_sum_sql}) / {len(forest.trees)})"),
        )
    )

    def build_report(match: Column, score: Column) -> Column:
        return F.struct(
            match.start.alias("start"),
            F.length(match.value).alias("length"),
            score.alias("score"),
        )

    replacements = F.zip_with(
        matches,
        "scores",
        lambda match, score: F.when(score >= threshold, mask).otherwise(match.value),
    )
    return unpack_rows(
        scored,
        text=F.when(F.size(matches) > 0, interleave_text(gaps, replacements)).otherwise(
            F.col("row.text")
        ),
        n_candidates=F.size(matches),
        secrets=F.filter(
            F.zip_with(matches, "scores", build_report),
            lambda report: report.score >= threshold,
        ),
    )


def _split_on_candidates(text: Column) -> Column:
    """Split text into a struct of ``candidates`` and the ``gaps`` around them."""

    def build_result(values: Column, gaps: Column) -> Column:
        def build_candidate(start: Column, i: Column) -> Column:
            # Include the previous match in the context, since a long key name before a value is itself a candidate.
            before = F.right(
                F.concat_ws("", F.get(values, i - 1), gaps[i]), F.lit(_CONTEXT_CHARS)
            ).alias("before")
            after = F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after")
            return F.struct(
                start.alias("start"), values[i].alias("value"), before, after
            )

        return F.struct(
            F.transform(insertion_offsets(gaps, values), build_candidate).alias(
                "candidates"
            ),
            gaps.alias("gaps"),
        )

    def split_text(values: Column) -> Column:
        return let(
            F.when(F.size(values) > 0, F.split(text, _CANDIDATE_PATTERN)),
            lambda gaps: build_result(values, gaps),
        )

    return let(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_CANDIDATE_PATTERN), 0),
        split_text,
    )


def _build_dictionary(sample: DataFrame, size: int) -> tuple[str, ...]:
    """Build a 4-gram dictionary from known keywords and the findings' context, which reflects the corpus languages."""
    context = F.lower(F.concat_ws(" ", "finding.before", "finding.after"))
    fragments = sample.select(
        F.explode(F.regexp_extract_all(context, F.lit(_FRAGMENT_PATTERN))).alias(
            "fragment"
        )
    )
    top_fragments = (
        fragments.groupBy("fragment")
        .count()
        .orderBy(F.desc("count"), "fragment")
        .limit(size)
        .collect()
    )
    keyword_fragments = {
        word[i : i + 4]
        for word in _SECRET_WORDS + _PLACEHOLDER_WORDS
        for i in range(len(word) - 3)
    }
    return tuple(sorted(keyword_fragments | {row.fragment for row in top_fragments}))


def _extract_features(
    finding: Column, path: Column, dictionary: Sequence[str]
) -> Column:
    value = finding.value
    length = F.length(finding.value)

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def contains_any(
        text: Column, words: Sequence[str], template: str = "{}"
    ) -> Column:
        return F.coalesce(
            text.rlike("(?i)" + template.format("|".join(words))), F.lit(False)
        )

    fragments = F.regexp_extract_all(F.lower(value), F.lit(_FRAGMENT_PATTERN))
    features = {
        "length": length,
        "class_changes": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "counting": match_rate(f"(?i)(?={'|'.join(_SEQUENTIAL_TRIGRAMS)})"),
        "digit_share": match_rate("[0-9]"),
        "upper_share": match_rate("[A-Z]"),
        "symbol_share": match_rate("[^a-zA-Z0-9]"),
        "dictionary_coverage": F.size(
            F.filter(fragments, lambda fragment: fragment.isin(*dictionary))
        )
        / length,
        "sample_path": contains_any(path, _SAMPLE_PATHS),
        "settings_path": contains_any(path, _CONFIG_PATHS),
        "assigned": finding.before.rlike(r"""[=:]\s*["']?$"""),
        "secret_word_before": contains_any(
            finding.before, _SECRET_WORDS, r"(?:{})\w*(?: is)?\W*$"
        ),
        "identifier_word_before": contains_any(
            finding.before, _IDENTIFIER_WORDS, r"(?<![a-z])(?:{})\d*\W*$"
        ),
        "sample_word_near": contains_any(
            F.concat(finding.before, value, finding.after), _PLACEHOLDER_WORDS
        ),
        "host_after": finding.after.startswith("@"),
    }
    return F.struct(
        *(feature.cast("double").alias(name) for name, feature in features.items())
    )
