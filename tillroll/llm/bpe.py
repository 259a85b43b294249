"""Byte-level BPE encoding and decoding as relational queries.

Each task runs DuckDB beside its rows. Encoding is a recursive query over (word, position,
token) rows: neighbouring tokens join the merge table, and every word contracts its leftmost
pair of minimum rank until no pair joins. Long words contract many such pairs in a round. Decoding joins the tokens with their bytes and
aggregates them in order. Words repeat, so each distinct word of a piece of the input is
encoded once.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.columns import passed_on, pieces, rest

#: How texts are split into words that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No match of PATTERN reaches from one of these into the next. Unlike the separators 1C to 1F,
#: which re counts as white space, it has what PATTERN takes for that.
UNIT = r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+"
#: Texts are encoded together up to about this size, decoded up to so many tokens.
CHUNK_BYTES, CHUNK_TOKENS = 5_000_000, 250_000
#: Bytes of words in one query, or one longer word.
QUERY_BYTES = 400_000
#: Words from this many bytes on contract all the pairs at once that can't affect each other.
LONG_WORD = 50

# Rows are numbered over all words (n). ``step`` is (rank << 46) + bytes of the left token, so
# with n in between a minimum finds the leftmost pair of lowest rank and the row it swallows.
ENCODE_SQL = """
WITH RECURSIVE t(w, n, id, round) AS (
  SELECT w, n, id, 0 FROM tokens
  UNION ALL
  (WITH neighbours AS (
     SELECT w, n, id, lead(id) OVER o AS next, lead(w) OVER o AS next_w FROM t WINDOW o AS (ORDER BY n)),
   best AS (
     SELECT w, min(step + (n::BIGINT << 14)) AS m
     FROM neighbours JOIN merges ON a = id AND b = next WHERE next_w = w GROUP BY w)
   SELECT w, n, CASE WHEN n = (m >> 14) & 4294967295 THEN (m >> 46)::INT ELSE id END, round + 1
   FROM t JOIN best USING (w)
   WHERE n <> ((m >> 14) & 4294967295) + (m & 16383))
)
SELECT w, id FROM t JOIN (SELECT w, max(round) AS round FROM t GROUP BY w) USING (w, round) ORDER BY n
"""
# The same result for long words, which would take a round for each pair above. A round contracts
# every occurrence of a word's pair of minimum rank (of c, and in a run of equal tokens every other
# one) up to the first whose new token has a lower rank together with a neighbour: that one comes
# next. Only what a round changes is kept, by place.
ENCODE_LONG_SQL = """
WITH RECURSIVE t(n, w, id, gone) USING KEY (n) AS (
  SELECT n, w, id, false FROM tokens
  UNION
  (WITH live AS (
     SELECT n, w, id, row_number() OVER o AS r, lead(n) OVER o AS next_n, lead(id) OVER o AS next,
            lag(id) OVER o AS before, lead(id, 2) OVER o AS after
     FROM recurring.t WHERE NOT gone WINDOW o AS (PARTITION BY w ORDER BY n)),
   pairs AS (SELECT live.*, c, min(c) OVER (PARTITION BY w) AS low FROM live JOIN merges ON a = id AND b = next),
   least AS (SELECT *, r - row_number() OVER (PARTITION BY w ORDER BY r) AS run FROM pairs WHERE c = low),
   apart AS (SELECT * FROM least QUALIFY row_number() OVER (PARTITION BY w, run ORDER BY r) % 2 = 1),
   placed AS (SELECT *, CASE WHEN lag(r) OVER (PARTITION BY w ORDER BY r) = r - 2 THEN c ELSE before END AS beside FROM apart),
   checked AS (
     SELECT p.*, (x.c < p.c OR y.c < p.c) IS TRUE AS leads
     FROM placed p LEFT JOIN merges x ON x.a = beside AND x.b = p.c LEFT JOIN merges y ON y.a = p.c AND y.b = after),
   taken AS (
     SELECT * FROM checked
     QUALIFY NOT coalesce(bool_or(leads) OVER (PARTITION BY w ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false))
   SELECT unnest([n, next_n]), w, unnest([c, -1]), unnest([false, true]) FROM taken)
)
SELECT w, id FROM t WHERE NOT gone ORDER BY n
"""
# The connection has one thread, which aggregates rows in the order of the subquery.
DECODE_SQL = """
SELECT text, string_agg(bytes, '') AS bytes
FROM (SELECT t.text, v.bytes FROM tokens t JOIN vocabulary v USING (id) ORDER BY t.n)
GROUP BY text
"""


@dataclass
class Vocabulary:
    """Tokens by id, and every pair (a, b) whose concatenation is the token c."""

    tokens: list[bytes]
    pairs: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Reads a rank file: a token in base64 and its rank on each line."""
        lines = [line.value.split() for line in spark.read.text(path).collect()]
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        cuts = ((token[:i], token[i:], rank) for token, rank in ranks.items() for i in range(1, len(token)))
        pairs = [(ranks[a], ranks[b], rank) for a, b, rank in cuts if a in ranks and b in ranks]
        return cls(tokens, np.array(pairs, np.int32).reshape(-1, 3))

    def connect(self) -> duckdb.DuckDBPyConnection:
        con = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        sizes = np.array([len(x) for x in self.tokens])
        a, b, c = self.pairs.T
        given = pa.table({"a": a, "b": b, "c": c, "step": (c.astype(np.int64) << 46) + sizes[a]})
        con.register("given", given)
        con.execute("CREATE TABLE merges AS SELECT * FROM given")
        given = pa.table({"id": np.arange(len(sizes), dtype=np.int32), "bytes": [x.decode("latin-1") for x in self.tokens]})
        con.register("given", given)
        con.execute("CREATE TABLE vocabulary AS SELECT * FROM given")
        return con


def _ragged(values: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The entries of the lists ``which``, one after another; list i is values[bounds[i]:bounds[i + 1]]."""
    n = bounds[which + 1] - bounds[which]
    return values[np.repeat(bounds[which] - np.cumsum(n) + n, n) + np.arange(n.sum())]


def _lots(which: np.ndarray, words: list[bytes]) -> list[np.ndarray]:
    """The words ``which`` in lots of about QUERY_BYTES, as a query holds a row for each byte."""
    if not len(which):
        return []
    ends = np.cumsum([len(words[i]) for i in which])
    return np.split(which, np.flatnonzero(np.diff(ends // QUERY_BYTES)) + 1)


def _encoded(con: duckdb.DuckDBPyConnection, words: list[bytes], known: dict[bytes, int], single: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``words`` one after another, and their n + 1 bounds. A word that is a
    token itself is that token."""
    whole = np.array([known.get(word, -1) for word in words], np.int32)
    easy, hard = np.flatnonzero(whole >= 0), np.flatnonzero(whole < 0)
    word, ids = [easy], [whole[easy]]
    long = np.array([len(words[i]) >= LONG_WORD for i in hard], bool)
    lots = ((some, query) for part, query in ((hard[~long], ENCODE_SQL), (hard[long], ENCODE_LONG_SQL)) for some in _lots(part, words))
    for some, query in lots:
        data = np.frombuffer(b"".join([words[i] for i in some]), np.uint8)
        size = np.array([len(words[i]) for i in some], np.int64)
        n = np.arange(len(data), dtype=np.int32)
        con.register("tokens", pa.table({"w": np.repeat(some, size).astype(np.int32), "n": n, "id": single[data]}))
        found = con.sql(query).to_arrow_table()
        word.append(found["w"].to_numpy())
        ids.append(found["id"].to_numpy())
    word, ids = np.concatenate(word), np.concatenate(ids)
    order = np.argsort(word, kind="stable")
    return ids[order], np.r_[0, np.cumsum(np.bincount(word, minlength=len(words)))].astype(np.int64)


def _decoded(con: duckdb.DuckDBPyConnection, column: pa.Array) -> list[bytes]:
    """The bytes that each row's ids stand for."""
    rows = [np.frombuffer(x.as_py() or b"", "<u4") for x in column]
    ids = np.concatenate(rows).astype(np.int32)
    given = {"text": np.repeat(np.arange(len(rows), dtype=np.int32), [len(x) for x in rows]), "n": np.arange(len(ids), dtype=np.int32), "id": ids}
    con.register("tokens", pa.table(given))
    found = con.sql(DECODE_SQL).to_arrow_table()
    out = [b""] * len(rows)
    for text, data in zip(found["text"].to_pylist(), found["bytes"]):
        out[text] = data.as_py().encode("latin-1")
    return out


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in larger batches of about CHUNK_BYTES, as a distinct word costs most."""
    held, size = [], 0
    for batch in pieces(batches):
        held.append(batch)
        size += batch["text"].nbytes
        if size >= CHUNK_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def encode(docs: DataFrame, vocabulary: Vocabulary, pattern: str = PATTERN, check: bool = False) -> DataFrame:
    """The columns of ``docs`` but its ``text``, and the token ``ids`` of that as unsigned
    32-bit little-endian integers in one binary value.

    Each match of ``pattern`` is encoded separately; special tokens are ordinary text. A null
    or empty text has no ids. With ``check``, the ids are decoded at once, and the query fails
    if that doesn't give the text back.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        con = vocabulary.connect()
        known = {token: i for i, token in enumerate(vocabulary.tokens) if token}
        single = np.array([known[bytes([i])] for i in range(256)], np.int32)
        units_of, words_of = re.compile(UNIT).findall, regex.compile(pattern).findall
        for batch in _chunks(batches):
            units: dict[str, int] = defaultdict(count().__next__)
            rows = [np.fromiter(map(units.__getitem__, units_of(x.as_py() or "")), np.int64) for x in batch["text"]]
            words: dict[str, int] = defaultdict(count().__next__)
            flat, ends = [], [0]
            for unit in units:
                flat += words_of(unit)
                ends.append(len(flat))
            parts, bounds = np.fromiter(map(words.__getitem__, flat), np.int64, len(flat)), np.array(ends)
            ids, starts = _encoded(con, [word.encode() for word in words], known, single)
            bounds = np.r_[0, np.cumsum(np.diff(starts)[parts])][bounds]
            ids = _ragged(ids.astype("<u4"), starts, parts)
            out = [_ragged(ids, bounds, row).tobytes() for row in rows]
            done = pa.RecordBatch.from_pydict(rest(batch, "text") | {"ids": pa.array(out, pa.binary())})
            if check:
                back = (x for piece in pieces([done], "ids", 4 * CHUNK_TOKENS) for x in _decoded(con, piece["ids"]))
                if any(x != (text.as_py() or "").encode() for x, text in zip(back, batch["text"], strict=True)):
                    raise ValueError("The tokens of a text don't decode to it")
            yield done
            del batch, units, rows, words, flat, parts, ids, out, done
            pa.default_memory_pool().release_unused()  # or the next chunk's memory comes on top

    return docs.mapInArrow(run, passed_on(docs, "text", "ids binary"))


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The columns of ``tokens`` but its ``ids`` (as from :func:`encode`), and the ``bytes``
    that they stand for. Null or empty ids give no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        con = vocabulary.connect()
        for batch in pieces(batches, "ids", 4 * CHUNK_TOKENS):
            yield pa.RecordBatch.from_pydict(rest(batch, "ids") | {"bytes": pa.array(_decoded(con, batch["ids"]), pa.binary())})

    return tokens.mapInArrow(run, passed_on(tokens, "ids", "bytes binary"))
