"""Lexicon matching and text tokenization."""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.functions.columns import ColumnOrName, evaluate_once
from cartload.operators.joins import enrich

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dictionaries of up to this many characters are broadcast; larger ones are joined instead.
BROADCAST_LIMIT_CHARACTERS = 5_000_000

_FIRST_CHAR_BUCKETS = 4096
_HAN_FIRST, _HAN_LAST = "\u4e00", "\u9fff"
_HAN = f"{_HAN_FIRST}-{_HAN_LAST}"
_RUN_PATTERN = rf"[{_HAN}]+|[\p{{L}}\p{{Nd}}&&[^{_HAN}]]+"


def _first_char_bucket(character: Column) -> Column:
    """Hash a first character into a fixed number of buckets, bounding the length lookup table for any lexicon."""
    return F.pmod(F.hash(character), F.lit(_FIRST_CHAR_BUCKETS))


def find_lexicon_matches(
    texts: DataFrame, text: str, lexicon: DataFrame, entry_column: str = "word"
) -> DataFrame:
    """Return one row per occurrence of a lexicon entry in a text, including overlaps, with its byte `offset`.

    At each character, substrings as long as the entries that may start with it are joined to the lexicon, so the
    lexicon can be any size. Substrings are sliced by byte, which costs the same at any offset in a long text.
    """
    entries = lexicon.where(f"{entry_column} <> ''").selectExpr(
        "*", f"binary({entry_column}) AS _piece"
    )
    entries_by_bucket = entries.groupBy(
        _first_char_bucket(F.expr(f"binary(left({entry_column}, 1))"))
    )
    lengths = dict(entries_by_bucket.agg(F.collect_set(F.length("_piece"))).collect())
    length_lookup = F.from_json(
        F.lit(
            json.dumps([lengths.get(bucket) for bucket in range(_FIRST_CHAR_BUCKETS)])
        ),
        "array<array<int>>",
    )
    utf8_width = "CASE WHEN _lead < X'C0' THEN 1 WHEN _lead < X'E0' THEN 2 WHEN _lead < X'F0' THEN 3 ELSE 4 END"
    return (
        texts.where(f"{text} <> ''")
        .selectExpr("*", f"binary({text}) AS _bytes")
        .selectExpr("*", "explode(sequence(0, length(_bytes) - 1)) AS offset")
        .selectExpr("*", "substr(_bytes, offset + 1, 1) AS _lead")
        .where("_lead NOT BETWEEN X'80' AND X'BF'")
        .withColumn(
            "_length",
            F.explode(
                length_lookup[
                    _first_char_bucket(
                        F.expr(f"substr(_bytes, offset + 1, {utf8_width})")
                    )
                ]
            ),
        )
        .where("offset + _length <= length(_bytes)")
        .selectExpr(
            *texts.columns, "offset", "substr(_bytes, offset + 1, _length) AS _piece"
        )
        .join(entries, "_piece")
        .drop("_piece")
    )


def _extract_runs(text: ColumnOrName) -> Column:
    """Extract runs of Han characters and of other letters or digits as a lowercase, space-separated string."""
    return F.lower(F.concat_ws(" ", F.regexp_extract_all(text, F.lit(_RUN_PATTERN), 0)))


def _longest_matches(
    run: str, known: frozenset[str], falling_lengths: Sequence[int]
) -> Iterator[str]:
    start = 0
    while start < len(run):
        for length in falling_lengths:
            if (word := run[start : start + length]) in known:
                break
        else:
            word = run[start]
        yield word
        start += len(word)


def _tokenize_runs(
    runs: str, known: frozenset[str], falling_lengths: Sequence[int]
) -> list[str]:
    tokens = []
    for run in runs.split():
        tokens += (
            _longest_matches(run, known, falling_lengths)
            if _HAN_FIRST <= run[0] <= _HAN_LAST
            else [run]
        )
    return tokens


def _make_broadcast_tokenizer(dictionary: DataFrame) -> Callable[[Column], Column]:
    """Build a pandas UDF that tokenizes `_extract_runs` output. The dictionary must be small enough to broadcast."""
    vocabulary = frozenset(row.word for row in dictionary.collect())
    descending_lengths = sorted(set(map(len, vocabulary)) - {1}, reverse=True)
    broadcast_vocabulary = dictionary.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("array<string>")
    def tokenize(texts: pd.Series) -> pd.Series:
        return texts.map(
            partial(
                _tokenize_runs,
                known=broadcast_vocabulary.value,
                falling_lengths=descending_lengths,
            )
        )

    return tokenize


def _is_broadcastable(dictionary: DataFrame) -> bool:
    return (
        dictionary.agg(F.sum(F.length("word"))).first()[0] or 0
    ) <= BROADCAST_LIMIT_CHARACTERS


def _tokenize_han_runs(han_runs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Tokenize each distinct (digest, run) into the array `cut`, using a join instead of an in-memory lookup."""
    # Each Han character is three bytes in UTF-8, and is its own token unless a longer word starts at it.
    characters = han_runs.selectExpr(
        "digest", "posexplode(split(run, '')) AS (start, word)"
    )
    matches = find_lexicon_matches(han_runs, "run", dictionary).selectExpr(
        "digest", "int(offset / 3) AS start", "word"
    )
    longest_matches = (
        characters.unionByName(matches)
        .groupBy("digest", "start")
        .agg(F.max("word").alias("word"))
    )
    forward_match_expr = """aggregate(
        sort_array(collect_list(struct(start, word))),
        struct(0 AS next, CAST(array() AS array<string>) AS cut),
        (so_far, found) -> if(found.start < so_far.next, so_far,
                              struct(found.start + length(found.word) AS next, so_far.cut || array(found.word) AS cut))
    ).cut"""
    return longest_matches.groupBy("digest").agg(
        F.expr(forward_match_expr).alias("cut")
    )


def _tokenize_by_join(
    rows: DataFrame, text: ColumnOrName, dictionary: DataFrame, key: Sequence[str]
) -> DataFrame:
    keyed = rows.withColumn("_row", F.struct(*key))
    runs = (
        keyed.select(
            "_row",
            F.posexplode(F.split(_extract_runs(text), " ")).alias("place", "run"),
        )
        .where("run <> ''")
        .withColumn("digest", evaluate_once(F.sha2("run", 256)))
    )
    han_runs = (
        runs.where(F.col("run").rlike(f"^[{_HAN}]")).select("digest", "run").distinct()
    )
    tokens = (
        enrich(runs, _tokenize_han_runs(han_runs, dictionary), "digest")
        .groupBy("_row")
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(place, coalesce(cut, array(run)) AS cut))).cut) AS words"
            )
        )
    )
    return (
        keyed.join(tokens, "_row", "left")
        .withColumn("words", F.coalesce("words", F.array()))
        .drop("_row")
    )


def with_words(
    rows: DataFrame, text: ColumnOrName, dictionary: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Tokenize `text` into a new `words` column; `key` must uniquely identify a row.

    Han text has no spaces, so it is segmented by forward maximum matching, falling back to single characters.
    Any other run of letters or digits becomes one lowercase token. All remaining characters are delimiters.
    """
    valid_words = dictionary.where("word <> ''").select("word")
    if _is_broadcastable(valid_words):
        return rows.withColumn(
            "words", _make_broadcast_tokenizer(valid_words)(_extract_runs(text))
        )
    return _tokenize_by_join(rows, text, valid_words, key)


def register_tokenizer_udtf(dictionary: DataFrame, name: str = "cut_words") -> None:
    """Register the `with_words` tokenizer as a SQL table function: `SELECT word FROM logs, LATERAL cut_words(item)`."""
    spark = dictionary.sparkSession
    valid_words = dictionary.where("word <> ''").select("word")
    if not _is_broadcastable(valid_words):
        raise ValueError(
            "this dictionary is too large to hand to every task; with_words joins it instead"
        )
    spark.udf.register(f"{name}_of_runs", _make_broadcast_tokenizer(valid_words))
    runs_expr = f"lower(concat_ws(' ', regexp_extract_all(text, r'{_RUN_PATTERN}', 0)))"
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(text string) RETURNS TABLE (place int, word string)
                  RETURN SELECT posexplode(words) FROM (SELECT {name}_of_runs({runs_expr}) AS words)"""
    )
