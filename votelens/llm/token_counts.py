"""Token counts of whole texts without making their token ids.

A byte-level tokenizer first cuts a text into pre-tokens (a word with the space before it, a run of
digits or of signs) and encodes each of them alone.  A text's count is therefore the sum over its
pre-tokens of how often they occur times how many tokens they make, and each distinct pre-token of
the corpus has to be encoded only once.

Common pre-tokens would be hot keys in the join between texts and pre-tokens.  Those that make up
more than a millionth of all occurrences, of which there cannot be more than a million, are sent to
every task instead and summed there; only occurrences of rarer ones are joined by a shuffle.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from votelens.sources.stages import checkpoint_root, write_version

COMMON_SHARE = 1e-6  # share of all occurrences from which a pre-token counts as common
COMMON_LENGTH = 64  # characters; longer ones are joined however common they are
HELD = 300_000  # distinct strings that a task counts before it hands them on
_PART_START = re.compile(r" (?=\S)")  # no pre-token reaches over the start of such a space
_PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([.,;:!?]?)")  # a word, perhaps with one sign behind it


class PreTokens:
    """Cuts texts as a byte-level tokenizer does, which is given as JSON text."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        added = self.tokenizer.get_added_tokens_decoder().values()
        if ("ByteLevel" not in repr(self.tokenizer.pre_tokenizer) or self.tokenizer.normalizer is not None
                or any(t.lstrip or t.rstrip or t.single_word for t in added)):
            raise ValueError("only byte-level tokenizers without a normalizer can be counted by pre-tokens")
        names = sorted((t.content for t in added), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, names))) if names else None

    def parts(self, text: str) -> tuple[list[str], int]:
        """Parts of a text that are cut further separately, and how many special tokens stand between them."""
        segments = self.special.split(text) if self.special else [text]
        parts = []
        for segment in segments:
            first, *others = _PART_START.split(segment)
            parts.append(first)
            parts += [" " + part for part in others]
        return parts, len(segments) - 1

    def cut(self, part: str) -> list[str]:
        """The pre-tokens of a part; plain words need no tokenizer for that."""
        if plain := _PLAIN.fullmatch(part):
            return [plain[1], plain[2]] if plain[2] else [part]
        return [part[start:end] for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]

    def tokens(self, piece: str) -> int:
        encode = self.tokenizer.model.tokenize
        return sum(len(encode(letters)) for letters, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(piece))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back."""
    spark = df.sparkSession
    return spark.read.parquet(write_version(df, f"{checkpoint_root(spark)}/votelens-token-counts/{uuid.uuid4().hex}"))


def _texts(batch: pa.RecordBatch) -> Iterator[str]:
    for at in range(0, batch.num_rows, 256):
        for text in batch.column("text").slice(at, 256).to_pylist():
            yield text or ""


def _occurrences(tokenizer: str):
    """Task function: distinct pre-tokens of its texts and how often they occur."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = PreTokens(tokenizer)
        parts: Counter[str] = Counter()

        def pieces() -> pa.RecordBatch:
            found: Counter[str] = Counter()
            for part, times in parts.items():
                for piece in cutter.cut(part):
                    found[piece] += times
            parts.clear()
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                              ["piece", "times"])

        for batch in batches:
            for text in _texts(batch):
                parts.update(cutter.parts(text)[0])
                if len(parts) > HELD:
                    yield pieces()
        yield pieces()
    return run


def _encoded(tokenizer: str):
    """Task function: the number of tokens of each pre-token."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = PreTokens(tokenizer)
        for batch in batches:
            tokens = pa.array(map(cutter.tokens, batch.column("piece").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens], ["piece", "times", "tokens"])
    return run


def _summed(tokenizer: str, common):
    """Task function: per text the tokens of its common pre-tokens, and the rare ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, known = PreTokens(tokenizer), common.value.get
        for batch in batches:
            sums, ends, rare = [], [0], []
            for text in _texts(batch):
                parts, tokens = cutter.parts(text)
                for part in parts:
                    if (more := known(part)) is not None:
                        tokens += more
                        continue
                    for piece in cutter.cut(part):
                        if (more := known(piece)) is not None:
                            tokens += more
                        else:
                            rare.append(piece)
                sums.append(tokens)
                ends.append(len(rare))
            pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rare, pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(sums, pa.int64()), pieces],
                                             ["doc_id", "n_bytes", "tokens", "rare"])
    return run


def count_tokens(documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row, for a byte-level tokenizer given as JSON text.

    Counts are those of the tokenizer without tokens for the begin and end of a text; names of special
    tokens that stand in a text count as one token each.  A null text is an empty one and has no tokens.
    Repeated rows, equal and null ids are returned as often as they occur; other columns are ignored, and
    an empty table gives an empty table.  Texts are read twice: once to collect the distinct
    pre-tokens, once to sum.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                             F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"))
    found = texts.select("text").mapInArrow(_occurrences(tokenizer), "piece string, times long")
    pieces = _stored(found.groupBy("piece").agg(F.sum("times").alias("times"))
                     .mapInArrow(_encoded(tokenizer), "piece string, times long, tokens long"))
    total = pieces.agg(F.sum("times")).first()[0] or 0
    common = pieces.filter((F.col("times") >= total * COMMON_SHARE) & (F.length("piece") <= COMMON_LENGTH))
    table = common.select("piece", "tokens").toArrow()
    shared = spark.sparkContext.broadcast(dict(zip(table.column("piece").to_pylist(), table.column("tokens").to_pylist())))

    summed = texts.mapInArrow(_summed(tokenizer, shared), "doc_id long, n_bytes long, tokens long, rare array<string>")
    rows = _stored(summed.withColumn("row", F.monotonically_increasing_id()))
    rest = (rows.select("row", F.explode("rare").alias("piece")).join(pieces.select("piece", F.col("tokens").alias("each")), "piece")
            .groupBy("row").agg(F.sum("each").alias("others")))
    return rows.drop("rare").join(rest, "row", "left").select(
        "doc_id", "n_bytes", (F.col("tokens") + F.coalesce("others", F.lit(0))).alias("n_tokens"))
