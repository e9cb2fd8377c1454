"""Token counts of whole texts, without making the tokens.

The tokenizer's merges are compiled to a deterministic transducer whose moves carry the change in
the number of tokens (see ``merges``). Between a visible character and white space the transducer
is always back in its first state. So texts are cut there, the count of a segment holds wherever
it stands, and the segments of all texts in a batch are handled at once: each different segment is
run through the transducer, and one running sum over all segments gives the count of every text.

Reads byte-level BPE files of the ``tokenizers`` library, and counts as that library does.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.llm.merges import MergeTransducer
from pageflow.llm.words import segments, slices, span_hashes

CONTEXT_TOKENS = 1024
#: Segment counts that a Python worker remembers before it begins anew.
MOST_SEGMENTS = 600_000
#: How the byte-level tokenizer splits texts before it merges.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_of_letter() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: visible Latin-1 letters stand for
    themselves, all other bytes for the letters from U+0100 on, in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class TokenCounter:
    """Counts the tokens of texts for one tokenizer file, given as its content."""

    def __init__(self, tokenizer: str):
        spec, letters = json.loads(tokenizer), byte_of_letter()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = [tuple(bytes(letters[c] for c in part) for part in m) for m in merges]
        vocabulary = [(bytes([b]), None) for b in range(256)] + [(a + b, (a, b)) for a, b in pairs]
        self.transducer = MergeTransducer(vocabulary, any_pair=False)
        self.pieces = regex.compile(PIECES)
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.known: dict[int, int] = {}

    def count(self, text: str) -> int:
        """The tokens of one text. Special tokens in it count as one each, and part what surrounds them."""
        if self.special is not None and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self.count, parts))
        return sum(self.transducer.count(piece.encode()) for piece in self.pieces.findall(text))

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """The tokens of each text."""
        data, cuts, rows = segments(texts)
        hashes, first, place = np.unique(span_hashes(data, cuts[:-1], cuts[1:]), return_index=True, return_inverse=True)
        if len(self.known) > MOST_SEGMENTS:
            self.known.clear()
        counts = np.empty(len(hashes), dtype=np.int64)
        for i, (key, at) in enumerate(zip(hashes.tolist(), first.tolist())):
            found = self.known.get(key)
            if found is None:
                found = self.known[key] = self.count(data[cuts[at] : cuts[at + 1]].tobytes().decode())
            counts[i] = found
        sums = np.concatenate([[0], np.cumsum(counts[place])])
        return np.diff(sums[rows])


def token_counts(docs: DataFrame, tokenizer_file: str | None = None, context: int = CONTEXT_TOKENS) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``context``).

    Null and empty texts have no tokens. Repeated rows each give a row; other columns are ignored.
    ``tokenizer_file`` is read once, by the driver; by default byte_bpe_50k.json in $TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": file.read()})

    def count(batches):
        # A Python worker keeps the shared value from task to task, and with it the compiled tokenizer.
        kept = shared.value
        counter = kept["counter"] = kept.get("counter") or TokenCounter(kept["tokenizer"])
        for batch in slices(batches):
            counts = pa.array(counter.count_all(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), counts], names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return rows.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > context)
