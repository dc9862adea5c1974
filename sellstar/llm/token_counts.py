"""Token counts of whole documents under a SentencePiece model.

No piece of such a model goes on after a space that follows another character,
so the text between two such places is encoded by itself. Most of these
stretches are vocabulary strings. Before any text is read, each vocabulary
string is encoded alone; those that give one token count as one wherever they
stand, and only the other stretches are merged by the library.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.llm.exchange import small_batches
from sellstar.llm.text import slices

SPACE = "▁"
STRETCH = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
REMEMBERED = 600_000


class StretchCounts(dict):
    """Tokens of each stretch: proven single tokens first, merged ones as they are met."""

    def __init__(self, processor):
        self.processor = processor
        pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
            raise ValueError("the model has pieces that go on over a space, so stretches can't be encoded alone")
        alone = [p for p in pieces if p.startswith(SPACE)]
        codes = processor.encode([self.surface(p) for p in alone], num_threads=1)
        super().__init__((p, 1) for p, ids in zip(alone, codes, strict=True) if len(ids) == 1)
        self.most = len(self) + REMEMBERED

    @staticmethod
    def surface(stretch: str) -> str:
        # The library puts a space before every text.
        return stretch[1:].replace(SPACE, " ")

    def learn(self, stretches: set[str]) -> None:
        """Merge the stretches that are not in the table yet."""
        if len(self) > self.most:
            for stretch in [s for s, n in self.items() if n > 1]:
                del self[stretch]
        new = list(stretches - self.keys())
        # One space alone is a token, but as a text the library takes it for an empty one.
        self.update((s, max(1, len(ids))) for s, ids in zip(new, self.processor.encode([self.surface(s) for s in new], num_threads=1), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        parts = [STRETCH.findall(text) if text else [] for text in self.processor.normalize(texts)]
        self.learn(set().union(*parts))
        return [sum(map(self.__getitem__, part)) for part in parts]


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens) of each row.

    Counts are those of the library for the whole text, without begin and end
    tokens. Null and empty texts have none. Repeated rows are counted each; other
    columns are ignored. `model_file` is a path that all executors can read.
    """

    def counts(batches):
        import sentencepiece

        table = StretchCounts(sentencepiece.SentencePieceProcessor(model_file=model_file))
        for batch in (part for whole in batches for part in slices(whole)):
            n = table.count(batch["text"].fill_null("").to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    kind = dict(sized.dtypes)["doc_id"]
    return sized.mapInArrow(counts, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, to find those that don't fit a context of 4,096 tokens."""
    small_batches(spark)
    return count_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
