"""BPE encoding that encodes shared text once, and decoding back to text.

Documents repeat each other's words and passages. Texts are cut into chunks at
content-defined points: a rolling hash of the bytes since the last white space
decides whether a chunk ends there, so equal passages are cut alike wherever
they stand. Each distinct chunk is put together once, from words that a worker
has encoded once. At the joins the words on both sides are encoded together
again; where that differs from the joined ids, the whole document is encoded
anew, so the ids always equal those of the tokenizers library. Vocabularies in
which white space makes tokens have no such chunks; their texts are encoded
whole.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geosnap.llm.common import slices, table
from geosnap.llm.hashing import Words, rolling, words

#: Mean words of a chunk.
CHUNK_WORDS = 64
#: Distinct words a worker remembers before it starts afresh (about 50 bytes each).
KNOWN_WORDS = 2_000_000
TOKENIZER_FILE = "word_bpe_49k.json"


def _gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[s : s + n]`` for each s, n."""
    ends = np.cumsum(sizes)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class ReusingEncoder:
    """Encodes columns of texts, remembering the ids of every word it has met."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one worker per core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Words can be encoded apart only if the white space about them makes no tokens.
        self.apart = self._encode([" a \n b\t"])[0] == sum(self._encode(["a", "b"]), [])
        self._forget()

    def _forget(self) -> None:
        self.codes = np.zeros(0, np.uint64)
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _places(self, found: Words, picked: np.ndarray) -> np.ndarray:
        """Where in the memory each picked word stands; words not met before are encoded."""
        codes, first, inverse = np.unique(found.codes[picked], return_index=True, return_inverse=True)
        if len(self.codes) + len(codes) > KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self.codes, codes)
        new = np.ones(len(codes), bool)
        inside = at < len(self.codes)
        new[inside] = self.codes[at[inside]] != codes[inside]
        if new.any():
            raw = found.raw.tobytes()
            which = picked[first[new]]
            encoded = self._encode([raw[s:e].decode() for s, e in zip(found.starts[which], found.ends[which])])
            sizes = np.array([len(e) for e in encoded], np.int64)
            starts = len(self.ids) + np.cumsum(sizes) - sizes
            self.ids = np.concatenate([self.ids, *(np.array(e, np.int32) for e in encoded)])
            self.codes, self.starts, self.sizes = (
                np.insert(old, at[new], add)
                for old, add in ((self.codes, codes[new]), (self.starts, starts), (self.sizes, sizes))
            )
            at = np.searchsorted(self.codes, codes)
        return at[inverse]

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Token ids of each whole text; null and empty texts have none."""
        if not self.apart:
            texts = column.fill_null("").to_pylist()
            return pa.array(self._encode(texts), pa.list_(pa.int32()))
        found = words(column)
        n = len(found.codes)
        opens = np.zeros(n + 1, bool)
        opens[found.first] = True  # a document opens a chunk
        opens[1:] |= found.codes % np.uint64(CHUNK_WORDS) == 0
        starts = np.flatnonzero(opens[:n])
        ends = np.append(starts[1:], n) if n else starts
        _, once, same = np.unique(rolling(found.codes, starts, ends), return_index=True, return_inverse=True)
        lengths = (ends - starts)[once]
        picked = _gather(np.arange(n), starts[once], lengths)
        places = self._places(found, picked)
        sizes = self.sizes[places]
        ids = _gather(self.ids, self.starts[places], sizes)
        word_ends = np.concatenate([[0], np.cumsum(sizes)])
        bounds = word_ends[np.concatenate([[0], np.cumsum(lengths)])]  # of each distinct chunk's ids
        flat = _gather(ids, bounds[:-1][same], np.diff(bounds)[same])
        chunk_ends = np.concatenate([[0], np.cumsum(np.diff(bounds)[same])])
        offsets = chunk_ends[np.searchsorted(starts, found.first)]
        out = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))
        wrong = self._disagreeing(found, np.union1d(starts, found.first[:-1] + 1))
        if len(wrong):
            lists, texts = out.to_pylist(), column.take(pa.array(wrong)).to_pylist()
            for i, ids_of in zip(wrong, self._encode(texts)):
                lists[i] = ids_of
            out = pa.array(lists, pa.list_(pa.int32()))
        return out

    def _disagreeing(self, found: Words, joins: np.ndarray) -> np.ndarray:
        """Texts in which the two words about a join encode otherwise together than apart."""
        text = np.searchsorted(found.first, joins, side="right") - 1
        inner = (joins < len(found.codes)) & (joins > found.first[np.minimum(text, len(found.first) - 1)])
        joins, text = joins[inner], text[inner]
        if not len(joins):
            return joins
        _, first, inverse = np.unique(rolling(found.codes, joins - 1, joins + 1), return_index=True, return_inverse=True)
        raw, at = found.raw.tobytes(), joins[first]
        together = self._encode([raw[s:e].decode() for s, e in zip(found.starts[at - 1], found.ends[at])])
        # Both words are looked up at once: a second look-up could clear the memory that the first one points into.
        left, right = np.split(self._places(found, np.concatenate([at - 1, at])), 2)
        apart = [
            np.concatenate([self.ids[self.starts[w] : self.starts[w] + self.sizes[w]] for w in pair]).tolist()
            for pair in zip(left, right)
        ]
        differs = np.array([a != b for a, b in zip(together, apart)])
        return np.unique(text[differs[inverse]])

    @functools.cached_property
    def tokens(self) -> pa.Array:
        """Each id's token."""
        return pa.array([self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Text of each list of ids, special tokens included."""
        if self.tokenizer.decoder is not None:
            return pa.array([self.tokenizer.decode(i or [], skip_special_tokens=False) for i in ids.to_pylist()])
        tokens = self.tokens.take(ids.flatten())  # without a decoder, tokens are joined by spaces
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), " ")


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> ReusingEncoder:
    return ReusingEncoder(tokenizer_json)


def _coded(tokenizer_json: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in slices(batches, 1):
            ids = encoder.encode(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, encoder.decode(ids)], ["doc_id", "ids", "decoded"])

    return coded


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids, decoded) of each whole text of ``docs`` (doc_id, text); other columns are ignored.

    ``ids`` equals the tokenizers library's ids without added special tokens,
    truncation or padding; ``decoded`` is the text these ids decode to, special
    tokens included. Null texts count as empty. The file is read by the session
    that plans the job and sent to the workers (1 to 2 MB).
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        content = source.read()
    return docs.select("doc_id", "text").mapInArrow(_coded(content), "doc_id long, ids array<int>, decoded string")


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document; returns token counts and digests of the ids and of the decoded text.

    The tokenizer defaults to the word BPE file in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    coded = encode_documents(table(spark, tables_dir, "documents"), path)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
