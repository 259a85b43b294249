"""Token ids against another implementation of byte-level BPE, over made-up words."""

import os
import random
import time

import numpy as np
import tiktoken
from tiktoken.load import load_tiktoken_bpe

from tillroll.llm import bpe, jobs


def test_ids_of_short_long_and_odd_words(spark):
    pick = random.Random(7)
    word = lambda letters, n: "".join(pick.choice(letters) for _ in range(n))
    texts = [" ".join(word("etaoinshrdlu", pick.randint(1, 15)) for _ in range(300)), word("abc", 900), "a" * 1001, word("été日本語ß", 700)]
    texts += [word("etaoin", bpe.LONG_WORD - 1) + " " + word("etaoin", bpe.LONG_WORD), "x \n\n  y's 12345 !?!", "", None, "́" * 300, "=" * 5000]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    other = tiktoken.Encoding("multi", pat_str=bpe.PATTERN, mergeable_ranks=load_tiktoken_bpe(path), special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in bpe.encode(docs, jobs.vocabulary(spark)).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == other.encode_ordinary(texts[r.doc_id] or ""), r.doc_id


def test_time_grows_with_the_length_of_a_word(spark):
    words, pick = jobs.vocabulary(spark), random.Random(8)
    con, single = words.connect(), np.array([words.tokens.index(bytes([i])) for i in range(256)], np.int32)

    def seconds(n: int) -> float:
        text, began = bytes(pick.choice(b"etaoinshrdlu") for _ in range(n)), time.process_time()
        bpe._encoded(con, [text], {}, single)
        return time.process_time() - began

    assert seconds(12_000) < 9 * seconds(3_000)


def test_many_words_of_medium_length_fit_in_memory(spark):
    words, pick = jobs.vocabulary(spark), random.Random(9)
    con, single = words.connect(), np.array([words.tokens.index(bytes([i])) for i in range(256)], np.int32)
    con.execute("SET temp_directory = ''")  # fail instead of using the disk
    texts = [bytes(pick.choices(b"etaoinshrdlu", k=190)) for _ in range(6_000)]
    ids, bounds = bpe._encoded(con, texts, {}, single)
    assert [b"".join(words.tokens[i] for i in ids[a:b]) for a, b in zip(bounds, bounds[1:])] == texts
