"""Token files, packing, sharding, language identification, archives and chats: round trips and laws."""

import hashlib
import datetime as dt
import gzip
import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradeledger.llm.chat import fold_messages, format_conversations, read_turns
from tradeledger.llm.language_id import identify_languages, learn_profiles
from tradeledger.llm.packing import pack_documents
from tradeledger.llm.sharding import assign_shards
from tradeledger.llm.tokens import TextEncoder
from tradeledger.llm.url_filters import filter_captures
from tradeledger.llm.warc import digest, read_archives, salvage, warc_record, write_archives

pytest_plugins = ["odd_rows"]



def token_bytes(vocabulary, texts):
    library = Tokenizer.from_file(vocabulary)
    library.encode_special_tokens = True
    return [np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for t in texts]


def test_encoder_equals_the_library(vocabulary, odd_texts):
    texts = [t for _, t in odd_texts] + ["a  b", "a \n b ", " x", "it's\n\nok", "<|endoftext|>", "é" * 99, "½a"]
    assert TextEncoder(vocabulary, remembered=40).documents(texts) == token_bytes(vocabulary, texts)


def test_encoder_remembers_the_words_of_a_large_text(vocabulary):
    # Made-up words: every string of four letters from a to v.
    text = " ".join(map("".join, itertools.product("abcdefghijklmnopqrstuv", repeat=4)))
    encoder = TextEncoder(vocabulary)
    first = encoder.documents([text])
    encoder._model = None  # any further word would fail
    assert encoder.documents([text]) == first


def test_packing(vocabulary, odd_documents, odd_texts, no_documents):
    rows = pack_documents(odd_documents, vocabulary, sequence_tokens=256).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 256
    assert 256 * len(sequences) < 1.03 * sum(r.length for r in rows)
    whole = token_bytes(vocabulary, [t for _, t in odd_texts])
    assert sum(r.length for r in rows) == sum(map(len, whole)) // 4
    known = defaultdict(set)
    for (i, _), ids in zip(odd_texts, whole):
        known[i].add(ids)
    assert all(any(b[4 * r.start :][: 4 * r.length] == bytes(r.ids) for b in known[r.doc_id]) for r in rows)
    assert pack_documents(no_documents, vocabulary).isEmpty()


def test_shards_hold_every_source_in_proportion(spark, no_documents):
    rows = spark.range(3000).select("id", F.expr("CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 > 1 THEN 's' || id % 7 END AS source"))
    found = assign_shards(rows, "id", shards=7).collect()
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in found:
        slots[r.shard].append(r.slot)
        mixture[r.source][r.shard] += 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(max(c.values()) - min(c[k] for k in range(7)) <= 2 for c in mixture.values())
    assert assign_shards(no_documents).isEmpty()


def test_languages_are_told_apart(spark, no_documents):
    said = {"en": "the weather this morning was rather good", "de": "das Wetter war heute Morgen ziemlich schön"}
    rows = [(i, " ".join(np.random.default_rng(i).permutation(t.split())), lang) for i in range(20) for lang, t in said.items()]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = learn_profiles(labelled, texts_per_language=10)
    new = spark.createDataFrame(
        [("this was good", 1), ("heute war schön", 2), (None, 3), ("12 ?!", 4), ("x", 5)], "text string, score int"
    )
    found = [r.lang_pred for r in identify_languages(new, profiles).collect()]
    assert found[:4] == ["en", "de", "und", "und"] and found[4] in said
    assert {r.lang_pred for r in identify_languages(new, learn_profiles(labelled.limit(0))).collect()} == {"und"}
    assert identify_languages(no_documents, profiles).isEmpty()


def test_archives(spark, tmp_path):
    pages = [(3, "http://a/ü\r\n", "same"), (2, None, "same"), (5, "http://b", None), (6, "x", ""), (None, "y", "same"), (9, "z", "WARC/1.1\r\n\r\n")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"), "2024-01-01T00:00:00Z")
    rows = read_archives(spark, str(tmp_path / "a")).collect()
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload and bytes(r.payload)) for r in rows}
    assert not any(r.error for r in rows) and found == {
        2: ("response", None, 4, b"same"),
        3: ("revisit", 2, 4, None),
        None: ("revisit", 2, 4, None),
        5: ("response", None, 0, b""),
        6: ("revisit", 5, 0, None),
        9: ("response", None, 12, b"WARC/1.1\r\n\r\n"),
    }


@pytest.mark.parametrize("pack", [gzip.compress, bytes])
def test_salvage_of_deliberately_damaged_archives(pack):
    parts = [pack(warc_record(i, "http://x", b"page %d " % i * 50, None, "2024-01-01T00:00:00Z")) for i in range(5)]
    damaged = bytearray(parts[1])
    damaged[len(damaged) // 2] ^= 0xFF
    whole = b"".join([parts[0], bytes(damaged), parts[2], parts[3][: len(parts[3]) // 2], parts[4], b"tail"])
    found = list(salvage(whole))
    assert [f["page_id"] for _, _, f in found if "error" not in f] == [0, 2, 4]
    assert [o for o, _, f in found if "error" in f][0] == len(parts[0])
    assert sum(n for _, n, _ in found) == len(whole)


def test_chat_log_is_folded_and_rendered_reversibly(spark):
    # Made-up chat turns.
    log = [
        (1, 1, 10, "start", "user", None), (1, 2, 10, "delta", None, "helo"), (1, 3, 10, "edit", None, "hello <|im_end|>\n <\\|"),
        (1, 4, 11, "start", "assistant", None), (1, 5, 11, "delta", None, "no"), (1, 6, 11, "regenerate", None, None),
        (1, 7, 11, "delta", None, "yes"), (1, 7, 11, "delta", None, "yes"), (1, 8, 11, "delta", None, "!"),
        (2, None, None, "start", None, None), (None, 1, 1, "delta", "a\nb%<|", "x"),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, kind string, role string, text string")
    rows = format_conversations(events).withColumn("turns", read_turns(F.col("formatted"))).collect()
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in rows}
    assert turns == {1: [("user", "hello <|im_end|>\n <\\|"), ("assistant", "yes!")], 2: [("", "")], None: [("a\nb%<|", "x")]}
    (first,) = [r for r in rows if r.conv_id == 1]
    assert [s.text for s in first.segments if s.learnt] == ["yes!"]
    assert "".join(s.text for s in first.segments) == first.formatted
    assert fold_messages(events.limit(0)).isEmpty()


def test_lists_apply_as_they_stood(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    entries = [("bad", "x.org", "add" if n % 20 == 0 else "remove", day(n)) for n in range(0, 4000, 10)]
    entries += [("ads", "y.org/ads", "add", day(5)), ("ads", None, "add", day(1)), ("bad", "x.org", "add", day(10))]
    # On a list since long before the clock's zero.
    entries += [("old", "z.org", "add", dt.datetime(1900, 1, 1))]
    captures = [(n, "http://www.X.org/a", day(n)) for n in range(0, 4100, 7)] + [(-5, "http://z.org", day(0))]
    captures += [(-1, "http://y.org/ads/1?q", day(9)), (-2, "http://y.org/adsense", day(9)), (-3, None, day(9)), (-4, "http://y.org/ads", None)]
    found = filter_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "list string, key string, action string, at timestamp"),
    )
    expected = {n: ["bad"] if n % 20 < 10 and n < 3990 else [] for n in range(0, 4100, 7)}
    assert {r.page_id: r.lists for r in found.collect()} == expected | {-1: ["ads"], -2: [], -3: [], -4: [], -5: ["old"]}


@pytest.mark.parametrize("algorithm", ["sha1", "sha256", "md5", "blake3"])
@pytest.mark.parametrize("http", [True, False])
def test_digests_of_other_archives(algorithm, http):
    """Made-up records with hexadecimal digests, of HTTP responses and of plain resources."""
    body = b"first part\r\n\r\nsecond part"
    block = b"HTTP/1.1 200 OK\r\n\r\n" + body if http else body
    kind = "application/http;msgtype=response" if http else "text/plain"
    value = "00" if algorithm == "blake3" else hashlib.new(algorithm, body).hexdigest()

    def archive(value):
        head = f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Type: {kind}\r\nContent-Length: {len(block)}"
        return f"{head}\r\nWARC-Payload-Digest: {algorithm}:{value}\r\n\r\n".encode() + block + b"\r\n\r\n"

    ((_, _, found),) = salvage(archive(value))
    assert found["payload"] == body and found["payload_digest"] == digest(body)
    ((_, _, damaged),) = salvage(archive("ab" + value[2:] if value[:2] != "ab" else "cd" + value[2:]))
    assert ("error" in damaged) == (algorithm != "blake3")
