"""Token counts of whole texts, as a tokenizer library would give them.

A byte-level BPE tokenizer first splits a text into pre-tokens and encodes each
on its own, so a text's count is the sum of its pre-tokens' lengths. Lengths are
looked up in two tiers: a table of frequent pre-tokens that every task gets, and
a cache that each task fills as it encodes the others. No pre-token is shuffled.
Tokenizers of other kinds encode whole texts.
"""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.llm.tables import about

SAMPLE_DOCUMENTS = 2_000  # from which the frequent pre-tokens are taken; the rest are encoded when met
FREQUENT = 50_000
CACHED = 300_000
LONGEST_SAMPLED = 200_000

# How byte-level tokenizers split a text into pre-tokens.
PRETOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Characters that newer and older Unicode tables class alike. Texts with others are left to the tokenizer as a whole.
SETTLED = r"\x00-\u0557\u2000-\u206F"
_UNSETTLED = regex.compile(f"[^{SETTLED}]")


def splits_into_pretokens(definition: str) -> bool:
    """Whether a tokenizer's JSON definition encodes byte-level pre-tokens one by one."""
    parts = json.loads(definition)
    pre = parts.get("pre_tokenizer") or {}
    plain = not parts.get("normalizer") and not parts.get("truncation") and not parts.get("padding")
    return plain and parts["model"]["type"] == "BPE" and pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")


class PretokenLengths(dict):
    """Pre-token to its number of tokens; those not yet known are encoded when asked for."""

    def __init__(self, tokenizer, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent

    def __missing__(self, pretoken: str) -> int:
        if len(self) >= len(self.frequent) + CACHED:
            self.clear()
            self.update(self.frequent)
        as_bytes = self.tokenizer.pre_tokenizer.pre_tokenize_str(pretoken)
        self[pretoken] = length = sum(len(self.tokenizer.model.tokenize(part)) for part, _ in as_bytes)
        return length


def text_counter(name: str, definition: bytes, frequent: dict[str, int]):
    """A function from a list of texts to their token counts, without added special tokens."""
    if name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=definition)
        return lambda texts: [len(pieces.encode(t)) for t in texts]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    whole = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    if not splits_into_pretokens(definition.decode()):
        return lambda texts: [whole(t) for t in texts]
    special = [t["content"] for t in json.loads(definition)["added_tokens"]]
    length = PretokenLengths(tokenizer, frequent).__getitem__

    def count(text: str) -> int:
        if any(s in text for s in special) or _UNSETTLED.search(text):
            return whole(text)  # special strings are cut out before the text is split
        return sum(map(length, PRETOKEN.findall(text)))

    return lambda texts: [count(t) for t in texts]


def frequent_lengths(docs: DataFrame, definition: bytes) -> dict[str, int]:
    """Lengths of the most frequent pre-tokens in a sample of ``docs``."""
    from tokenizers import Tokenizer

    sample = about(docs.where(F.length("text") <= LONGEST_SAMPLED), SAMPLE_DOCUMENTS, "doc_id").select("text").toArrow()
    counts = Counter(p for text in sample.column("text").to_pylist() for p in PRETOKEN.findall(text))
    lengths = PretokenLengths(Tokenizer.from_str(definition.decode()), {})
    return {p: lengths[p] for p, _ in counts.most_common(FREQUENT)}


def token_counts(docs: DataFrame, tokenizer_path: str, most_tokens: int = 1024) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs`` (doc_id, text).

    ``tokenizer_path`` is a file the driver can read: ``.json`` for the
    tokenizers library or ``.model`` for sentencepiece; its content travels to
    the tasks. No begin, end or other special tokens are added, nothing is cut
    or padded, and special strings inside a text count as the library treats
    them by default. A null text counts as empty. Other columns are ignored.
    """
    with open(tokenizer_path, "rb") as file:
        definition = file.read()
    two_tiers = tokenizer_path.endswith(".json") and splits_into_pretokens(definition.decode())
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    frequent = frequent_lengths(docs, definition) if two_tiers else {}
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_path, definition, frequent))

    def run(batches):
        count = text_counter(*shared.value)
        for batch in batches:
            counts = count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    sized = docs.select("doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes"))
    counted = sized.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > most_tokens)
