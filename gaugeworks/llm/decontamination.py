"""Benchmark contamination detection in training documents using an Aho-Corasick automaton.

A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. The automaton indexes
every word n-gram of every benchmark question and answer. Each document is scanned once, and the words covered by a
matching n-gram are mapped back to their offsets in the original text.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import repeat

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions import literal, named, quoted, unused_name
from gaugeworks.llm.columns import build_struct_column, text_of, with_struct_fields
from gaugeworks.operators.lookup import LookupTable
from gaugeworks.workspace import stage

WINDOW_WORDS = 13
# A document is contaminated if its fraction of matched words is at least 1 / WORDS_PER_HIT.
WORDS_PER_HIT = 20

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else 0x20 for byte in range(256)
).lower()

# An automaton uses up to 1.5 kB of memory per benchmark word.
_MAX_AUTOMATON_WORDS = 250_000
_MATCHES_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    automaton_words: int = _MAX_AUTOMATON_WORDS,
) -> DataFrame:
    """Add benchmark overlap columns to each row, replacing existing columns with the same names.

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching n-gram;
    - ``item_ids``: the distinct IDs of items with a matching n-gram, sorted as strings;
    - ``spans``: each run of matched words as code point offsets into the original text, end exclusive;
    - ``contaminated``: whether there is a match and at least one in ``words_per_hit`` words is matched.

    N-grams of ``window_words`` words are built separately for each of ``item_text_cols``, such as a question and its
    answer, and a shorter text forms a single n-gram. Null and empty texts have no words, and long texts are not
    truncated. Duplicate documents get the same result, duplicate items count once, and an item with a null ID is
    matched but omitted from ``item_ids``. An empty benchmark matches nothing, and empty input returns an empty result.

    The benchmark's words are counted before it is broadcast. Up to ``automaton_words`` words, the documents are read
    once without a shuffle. A larger benchmark is matched in chunks of about that size, with the same result.
    """
    texts = F.array(*map(text_of, item_text_cols))
    items = benchmark.select(
        F.col(quoted(item_col)).cast("string").alias("item"),
        F.explode(texts).alias("text"),
    )
    items = items.distinct()
    (word_count,) = items.selectExpr(
        f"sum(regexp_count(text, {literal(_WORD.pattern)}) + 1)"
    ).first()
    num_chunks = math.ceil((word_count or 1) / automaton_words)
    *earlier_chunks, last_chunk = (
        items.filter(f"pmod(xxhash64(item, text), {num_chunks}) = {i}")
        for i in range(num_chunks)
    )

    if earlier_chunks:
        digest_col = unused_name(docs, "_digest")
        earlier_matches_col = unused_name(docs, "_carried")
        docs = docs.withColumn(digest_col, F.sha2(text_of(text_col), 256))
        matches = (
            docs.select(
                digest_col,
                _match_benchmark_items(chunk, text_col, window_words).alias("found"),
            )
            for chunk in earlier_chunks
        )
        matches = reduce(
            DataFrame.union, (stage(df.filter("found.n_hit > 0")) for df in matches)
        )
        # Identical texts have identical matches, so collect_set keeps at most one result per chunk.
        matches = LookupTable(
            matches.groupBy(digest_col).agg(
                F.collect_set("found").alias(earlier_matches_col)
            ),
            [digest_col],
        )
        merged_matches = _match_benchmark_items(
            last_chunk, text_col, window_words, F.col(earlier_matches_col)
        )
        docs = with_struct_fields(matches.join(docs), merged_matches).drop(
            digest_col, earlier_matches_col
        )
    else:
        docs = with_struct_fields(
            docs, _match_benchmark_items(last_chunk, text_col, window_words)
        )
    return docs.withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND {words_per_hit} * n_hit >= n_words")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Filter out contaminated rows, preserving the schema. ``options`` are passed to ``find_contamination``."""
    packed = docs.select(*named(row="struct(*)", text=quoted(text_col)))
    return (
        find_contamination(packed, benchmark, **options)
        .filter("NOT contaminated")
        .select("row.*")
    )


def _match_benchmark_items(
    items: DataFrame, text_col: str, window_words: int, *earlier_match_cols: Column
) -> Column:
    """What one automaton over ``items`` finds in a text, together with any findings ``carried`` from other parts."""
    automaton_broadcast = items.sparkSession.sparkContext.broadcast(
        _build_automaton(items.collect(), window_words)
    )

    def scan_text(text: str, earlier_matches: list[dict] | None = None) -> tuple:
        automaton, word_codes, ngrams = automaton_broadcast.value
        words = _tokenise(text)
        intervals, matched_ngram_ids = [], set()
        for end_index, ngram_id in (
            automaton.iter("".join(map(word_codes.get, words, repeat("  "))))
            if ngrams
            else ()
        ):
            end = (end_index + 1) // 2
            _merge_interval(intervals, end - ngrams[ngram_id][0], end)
            matched_ngram_ids.add(ngram_id)
        item_ids = set().union(*(ngrams[ngram_id][1] for ngram_id in matched_ngram_ids))
        if not intervals and not earlier_matches:
            return len(words), 0, [], []

        word_offsets = [word.span() for word in _WORD.finditer(text)]
        if earlier_matches:
            item_ids.update(*(result["item_ids"] for result in earlier_matches))
            intervals = _merge_char_spans(
                intervals,
                [span for result in earlier_matches for span in result["spans"]],
                word_offsets,
            )
        spans = [
            (word_offsets[start][0], word_offsets[end - 1][1])
            for start, end in intervals
        ]
        return (
            len(words),
            sum(end - start for start, end in intervals),
            sorted(item_ids),
            spans,
        )

    def scan_batch(*columns: list) -> dict:
        return dict(
            zip(
                ("n_words", "n_hit", "item_ids", "spans"),
                zip(*map(scan_text, *columns)),
            )
        )

    return build_struct_column(
        scan_batch, _MATCHES_SCHEMA, text_of(text_col), *earlier_match_cols
    )


def _tokenise(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALISATION_TABLE).split()


def _build_automaton(
    items: Iterable[tuple[str | None, str]], window_words: int
) -> tuple:
    """Return the automaton, the word-to-code mapping, and the word count and item IDs of each indexed n-gram.

    Each benchmark word is encoded as two symbols from disjoint alphabets. This keeps the automaton small, ensures
    that matches start on word boundaries, and lets a match position be converted to a word index.
    """
    items = [(item_id, _tokenise(text)) for item_id, text in items]
    vocabulary = dict.fromkeys(word for _, words in items for word in words)
    base = math.isqrt(len(vocabulary)) + 1
    word_codes = {
        word: chr(33 + i % base) + chr(33 + base + i // base)
        for i, word in enumerate(vocabulary)
    }
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in items:
        encoded = "".join(map(word_codes.get, words))
        for start in range(max(len(words) - window_words + 1, min(len(words), 1))):
            item_ids_by_ngram[encoded[2 * start : 2 * (start + window_words)]].add(
                item_id
            )

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for ngram_id, ngram in enumerate(item_ids_by_ngram):
        automaton.add_word(ngram, ngram_id)
    automaton.make_automaton()
    return (
        automaton,
        word_codes,
        [
            (len(ngram) // 2, tuple(ids - {None}))
            for ngram, ids in item_ids_by_ngram.items()
        ],
    )


def _merge_interval(intervals: list[tuple[int, int]], start: int, end: int) -> None:
    """Add a word interval in place, merging overlapping or adjacent ones. No existing one may end after ``end``."""
    while intervals and intervals[-1][1] >= start:
        start = min(start, intervals.pop()[0])
    intervals.append((start, end))


def _merge_char_spans(
    intervals: list[tuple[int, int]],
    spans: list[dict],
    word_offsets: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Convert code point spans to word intervals and merge them with ``intervals``."""
    word_index_by_offset = {
        offset: i + is_end
        for i, bounds in enumerate(word_offsets)
        for is_end, offset in enumerate(bounds)
    }
    span_intervals = [
        (word_index_by_offset[span["start"]], word_index_by_offset[span["end"]])
        for span in spans
    ]
    merged = []
    for start, end in sorted(
        intervals + span_intervals, key=lambda interval: interval[1]
    ):
        _merge_interval(merged, start, end)
    return merged
