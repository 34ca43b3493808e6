"""Language identification by cross-parsing, following Ziv and Merhav (1993).

The suffix automaton of a language's labelled text accepts all of its substrings. A document is
greedily parsed into the longest phrases that the automaton accepts. Each phrase costs the bits of a
pointer into that text plus one byte, so a longer sample has no advantage, and the language with the
lowest total cost is predicted. Texts are normalised to lowercase UTF-8, with each run of ASCII
non-letters collapsed to a single space.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcast.llm.texts import concat_ranges, split_into_shards

UNDETERMINED_LANG = "und"
MAX_LANGUAGES = 256
# Texts are split into blocks for vectorized parsing; see ``PhraseParser.count_phrases``.
BLOCK_BYTES, GUESS_BYTES = 256, 40
BLOCK_BATCH_SIZE = 4096
PARALLEL_PASSES = 4
# Per-task cache limit for transition tables. Tables that do not fit are rebuilt for each batch.
TABLE_BYTES = 256 << 20
SHARD_BYTES = 4 << 20
SPACE, PADDING = ord(" "), 0
LETTER_BYTE_TABLE = bytes(
    b if b > 127 or chr(b) in string.ascii_lowercase else SPACE for b in range(256)
)
AUTOMATON_SCHEMA = (
    "lang string, n_bytes long, state binary, symbol binary, successor binary"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model with one row per language: its sample length and automaton transitions."""

    automata: pa.Table

    def predict(self, docs: DataFrame, score: str = "score") -> DataFrame:
        """Add ``lang_pred`` and a column named by ``score``, based only on each row's full ``text``.

        The score is the predicted language's per-byte likelihood, ``2 ** -(bits per byte)``,
        normalised over all languages. Ties are broken by language name. Texts that are null or have
        no letters get ``und`` and 0, as do all texts if the model is empty. Duplicate rows get
        identical results. Each text needs about eight times its size in memory.
        """
        automata = docs.sparkSession.sparkContext.broadcast(self.automata)

        @F.arrow_udf("lang_pred string, score double")
        def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            parser_cache = {}
            for texts in batches:
                yield _predict_languages(automata.value, parser_cache, texts)

        prediction = identify_language(
            F.when(_has_letter(), F.make_valid_utf8("text")).otherwise("")
        )
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], score: prediction["score"]}
        )


def fit_language_model(
    labelled_docs: DataFrame, sample_docs: int = 200, sample_bytes: int = 100_000
) -> LanguageModel:
    """Build an automaton for each ``lang``, in its own task, from a bounded sample of ``text``.

    Up to ``sample_docs`` distinct texts per language are sampled by hash, so duplicates count once
    and ids have no effect. They are concatenated shortest first and truncated to ``sample_bytes``.
    Rows with a null language or no letters are ignored. The model uses about 25 bytes per sampled
    byte and supports at most ``MAX_LANGUAGES`` languages.
    """
    valid_docs = labelled_docs.filter(F.col("lang").isNotNull() & _has_letter())
    valid_docs = valid_docs.select(
        F.col("lang").cast("string"), F.xxhash64("text").alias("draw"), "text"
    )
    n_texts = F.approx_count_distinct("draw").alias("count")
    counts = valid_docs.groupBy("lang").agg(n_texts).limit(MAX_LANGUAGES + 1).toArrow()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")

    def fit(rows: pa.Table) -> pa.Table:
        return _fit_language(sample_bytes, rows)

    sample_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy("draw", "text")
    )
    automata = (
        valid_docs.join(
            F.broadcast(labelled_docs.sparkSession.createDataFrame(counts)), "lang"
        )
        .filter(F.pmod("draw", "count") < 2 * sample_docs + 16)
        .distinct()
        .select(
            "lang", F.make_valid_utf8("text").alias("text"), sample_rank.alias("place")
        )
        .filter(F.col("place") <= sample_docs)
        .groupBy("lang")
        .applyInArrow(fit, AUTOMATON_SCHEMA)
    )
    return LanguageModel(automata.toArrow().sort_by("lang"))


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return the per-state transitions of the minimal suffix automaton; 0 is the initial state."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, length, last = [-1], [0], 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        successor = suffix_link[last] = transitions[state][symbol]
        if length[successor] > length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[successor]))
            suffix_link.append(suffix_link[successor])
            length.append(length[state] + 1)
            suffix_link[successor] = suffix_link[last] = clone
            while state >= 0 and transitions[state][symbol] == successor:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    return transitions


class PhraseParser:
    """One language's automaton as a dense table, where a missing transition starts a new phrase."""

    def __init__(self, automaton: dict):
        state, successor = (
            np.frombuffer(automaton[name], np.int32) for name in ("state", "successor")
        )
        alphabet, symbol = np.unique(
            np.frombuffer(automaton["symbol"], np.uint8), False, True
        )
        unknown_col = len(alphabet)
        padding_col = len(alphabet) + 1
        width = len(alphabet) + 2
        self._column = np.full(256, unknown_col, np.uint8)
        self._column[alphabet], self._column[PADDING] = (
            np.arange(len(alphabet)),
            padding_col,
        )
        self.phrase_bits = np.log2(automaton["n_bytes"]) + 8

        # Each entry is twice the offset of the next state's row, plus 1 if the byte starts a phrase.
        # The last state, used at the start of a text and after an unknown byte, has no transitions.
        reset_state = successor.max() + 1
        restart_states = np.full(width, reset_state, np.int32)
        restart_states[symbol[state == 0]] = successor[state == 0]
        table = np.tile(2 * width * restart_states + 1, (reset_state + 1, 1))
        table[state, symbol] = 2 * width * successor
        table[:, padding_col] = 0
        self.table = table.ravel()
        self._start = width * reset_state

    def count_phrases(
        self, blocks: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        """Count the phrases that start in each block, as if each text were parsed sequentially.

        Each block must start in the end state of the previous block. Greedy parses from different
        start states converge quickly, so that state is first guessed from a few bytes and all
        blocks are parsed speculatively in parallel. Mispredicted blocks are reparsed, the last few
        of them sequentially.
        """
        phrase_counts = np.zeros(len(blocks), np.int32)
        start_states = np.full(len(blocks), -1, np.int32)
        _, end_states = self._advance(
            blocks[:, -GUESS_BYTES:], np.full_like(start_states, self._start)
        )
        for pass_index in range(PARALLEL_PASSES + 1):
            expected_states = np.where(
                is_text_start, self._start, np.roll(end_states, 1)
            )
            mismatched = np.flatnonzero(start_states != expected_states)
            if pass_index < PARALLEL_PASSES:
                start_states[mismatched] = expected_states[mismatched]
                phrase_counts[mismatched], end_states[mismatched] = self._advance(
                    blocks[mismatched], start_states[mismatched]
                )
        is_continuation = np.append(~is_text_start, False)
        for i in mismatched.tolist():
            while is_continuation[i] and start_states[i] != end_states[i - 1]:
                start_states[i] = end_states[i - 1]
                phrase_counts[i], end_states[i] = self._advance_one(
                    blocks[i], int(start_states[i])
                )
                i += 1
        return phrase_counts

    def _advance(
        self, blocks: np.ndarray, start_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros_like(start_states)
        end_states = start_states.copy()
        for batch_start in range(0, len(blocks), BLOCK_BATCH_SIZE):
            batch = slice(batch_start, batch_start + BLOCK_BATCH_SIZE)
            batch_counts = phrase_counts[batch]
            states = end_states[batch]
            for symbols in np.ascontiguousarray(self._column[blocks[batch]].T):
                entries = self.table.take(states + symbols)
                batch_counts += entries & 1
                np.right_shift(entries, 1, out=states)
        return phrase_counts, end_states

    def _advance_one(self, block: np.ndarray, state: int) -> tuple[int, int]:
        table, phrase_count = memoryview(self.table), 0
        for symbol in self._column[block].tolist():
            state, starts_phrase = divmod(table[state + symbol], 2)
            phrase_count += starts_phrase
        return phrase_count, state


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _normalise_texts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the normalised bytes of each shard and the byte length of each of its texts."""
    for data, offsets in split_into_shards(pc.utf8_lower(texts), SHARD_BYTES):
        data = np.frombuffer(data.tobytes().translate(LETTER_BYTE_TABLE), np.uint8)
        extra_spaces = np.flatnonzero((data[1:] == SPACE) & (data[:-1] == SPACE)) + 1
        extra_spaces = extra_spaces[~np.isin(extra_spaces, offsets)]
        yield np.delete(data, extra_spaces), np.diff(
            offsets - np.searchsorted(extra_spaces, offsets)
        )


def _fit_language(sample_bytes: int, rows: pa.Table) -> pa.Table:
    texts = sorted(set(rows["text"].to_pylist()), key=lambda text: (len(text), text))
    data, _ = next(_normalise_texts(pa.array([" ".join(texts)])))
    sample = data[:sample_bytes].tobytes()
    transitions = build_suffix_automaton(sample)
    edges = [
        (state, *edge) for state, row in enumerate(transitions) for edge in row.items()
    ]
    state, symbol, successor = np.array(edges, np.int32).T
    arrays = {"state": state, "symbol": symbol.astype(np.uint8), "successor": successor}
    serialized = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table({"lang": rows["lang"][:1], "n_bytes": [len(sample)], **serialized})


def _split_into_blocks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised texts as padded blocks of ``BLOCK_BYTES``, and each text's block count."""
    blocks, block_counts = [], []
    for data, lengths in _normalise_texts(texts):
        n_blocks = -(-lengths // BLOCK_BYTES)
        is_text = np.ones(n_blocks.sum() * BLOCK_BYTES, bool)
        pad_lengths = n_blocks * BLOCK_BYTES - lengths
        is_text[
            concat_ranges(np.cumsum(n_blocks) * BLOCK_BYTES - pad_lengths, pad_lengths)
        ] = False
        padded = np.full(len(is_text), PADDING, np.uint8)
        padded[is_text] = data
        blocks.append(padded.reshape(-1, BLOCK_BYTES))
        block_counts.append(n_blocks)
    return np.concatenate(blocks), np.concatenate(block_counts)


def _get_cached_parser(
    automata: pa.Table, lang_index: int, cache: dict[int, PhraseParser]
) -> PhraseParser:
    parser = cache.get(lang_index) or PhraseParser(
        *automata.slice(lang_index, 1).to_pylist()
    )
    if sum(p.table.nbytes for p in (*cache.values(), parser)) <= TABLE_BYTES:
        cache[lang_index] = parser
    return parser


def _predict_languages(
    automata: pa.Table, parser_cache: dict[int, PhraseParser], texts: pa.Array
) -> pa.StructArray:
    labels = pa.array([*automata["lang"].to_pylist(), UNDETERMINED_LANG])
    best_lang = np.full(len(texts), len(automata))
    score = np.zeros(len(texts))
    if len(automata):
        blocks, block_counts = _split_into_blocks(texts)
        text_indices = np.repeat(np.arange(len(texts)), block_counts)
        has_text = block_counts > 0
        is_text_start = np.diff(text_indices, prepend=-1) > 0

        def sum_per_text(block_values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, block_values, len(texts))[has_text]

        parsers = (
            _get_cached_parser(automata, lang_index, parser_cache)
            for lang_index in range(len(automata))
        )
        bits = np.array(
            [
                sum_per_text(parser.count_phrases(blocks, is_text_start))
                * parser.phrase_bits
                for parser in parsers
            ]
        )
        excess_bits_per_byte = (bits - bits.min(axis=0)) / sum_per_text(
            np.count_nonzero(blocks, axis=1)
        )
        best_lang[has_text], score[has_text] = bits.argmin(axis=0), 1 / np.exp2(
            -excess_bits_per_byte
        ).sum(axis=0)
    return pa.record_batch(
        {"lang_pred": labels.take(best_lang), "score": score}
    ).to_struct_array()
