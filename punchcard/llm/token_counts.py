"""Token counts of whole texts, without shuffling a single pre-token.

Two tiers of lookups inside the tasks that read the texts: a compact table of
frequent text pieces and their token counts, drawn from a bounded sample and
broadcast to every worker, and a cache in each worker for the pieces the table lacks, which the
tokenizer encodes when they first occur.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.llm.hashed_words import slices
from punchcard.llm.tokenizing import TextEncoder, text_encoder

#: Entries of the broadcast table, a few megabytes.
FREQUENT = 50_000
#: The table is drawn from the beginnings of so many texts, each cut after so many characters. It changes no count.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 4_000, 4_000
#: Most pieces that a worker remembers; later ones are encoded each time they occur.
REMEMBERED = 600_000


class _Known(dict):
    """Token counts of pieces; one that is missing is encoded and remembered."""

    def __init__(self, table: dict[str, int], encoder: TextEncoder):
        super().__init__(table)
        self._encoder = encoder

    def __missing__(self, piece: str) -> int:
        count = len(self._encoder.ids(piece))
        if len(self) < REMEMBERED:
            self[piece] = count
        return count


def frequent_pieces(documents: DataFrame, tokenizer_file: str, most: int = FREQUENT) -> dict[str, int]:
    """Token counts of the pieces that are frequent in a bounded sample of texts, ``most`` at most.

    They only save time: a piece that the sample lacks is encoded by the
    worker that meets it. Spark reads no more partitions than the sample needs.
    """
    sample = documents.select(F.substring("text", 1, SAMPLE_CHARACTERS).alias("text")).limit(SAMPLE_TEXTS)
    encoder, seen = text_encoder(tokenizer_file), Counter()
    for row in sample.collect():
        # The last piece may be cut.
        seen.update((encoder.pieces(row.text or "") or ())[:-1])
    return {piece: len(encoder.ids(piece)) for piece, _ in seen.most_common(most)}


def token_counts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``documents``.

    Tokens are counted as the tokenizer library gives them, without added
    special tokens, truncation or padding. A null text counts as empty: no
    bytes, no tokens. Repeated rows and null ids give a row each. Other
    columns are ignored.
    """
    table = documents.sparkSession.sparkContext.broadcast(frequent_pieces(documents, tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        known = _Known(table.value, encoder)
        for batch in batches:
            for part in slices(batch):
                n = []
                for text in part.column("text"):
                    own = encoder.pieces(text.as_py() or "")
                    n.append(len(encoder.ids(text.as_py())) if own is None else sum(map(known.__getitem__, own)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_bytes"), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
                )

    rows = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
