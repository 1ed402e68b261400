"""Exact round trips of chat formatting, packing, sharding and web-archive records."""

from __future__ import annotations

import json
import os
import tracemalloc
import zlib
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from leadlake.llm import chat, packing, sharding, templates, warc

TEXTS = [None, "", "a", "a  b   c \n d\n\n\ne ", "<|endoftext|> x", "naïve 🙂 text", "word " * 5000, "same", "same", " "]


@pytest.mark.parametrize("text", ["<|im_end|>", "<\\|", "<\\\\|x|>", "a<", "|", "line\nbreak\\n", "<\\"])
def test_escapes_can_be_undone(text):
    assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)
    assert chat.unline(chat.line(text)) == text and "\n" not in chat.line(text)


def test_conversations_read_back(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_CHARACTERS", 100)
    # Turns made up for the test; some imitate control strings.
    turns = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "x<"), (1, 2, "as\nsistant", None), (2, None, None, "a"), (2, 0, "assistant", "b" * 200), (2, 1, "assistant", "c")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = defaultdict(list)
    for r in chat.format_conversations(rows).orderBy("conv_id", "part").collect():
        found[r.conv_id] += [(role, said) for role, said, _, _ in chat.read_turns(r.text)]
        assert all(r.text[s.start : s.end] in ("x<", "b" * 200, "c") for s in r.trained)
    assert found == {c: [(role or "", said or "") for conv, _, role, said in turns if conv == c] for c in (1, 2)}
    sums = {r.conv_id: r for r in chat.conversation_digests(rows).collect()}
    assert (sums[1].n_turns, sums[1].loss_chars, sums[2].loss_chars) == (3, 2, 201)
    assert chat.conversation_digests(rows.limit(0)).count() == 0


def test_templates():
    write = templates.compile_template("{% set a = 'x' + 'y' %}{% for m in ms %}{% if m.n == 1 and not m.z %}{{ a | upper }}{% elif m.n %}-{% else %}{% generation %}{{ m.t | trim }}{% endgeneration %}{% endif %}{% endfor %}!")
    assert templates.rendered(write({"ms": [{"n": 1}, {"n": 2}, {"t": " g "}]})) == [("XY-", False), ("g", True), ("!", False)]
    assert templates.fold(templates.parse("a{% if 1 == 2 %}b{% else %}{{ 'c' + 'd' }}{% endif %}"), templates.FILTERS) == [("print", ("constant", "a")), ("print", ("constant", "cd"))]
    for wrong in ("{% if x %}", "{{ x( }}", "{{ x | nothing }}", "{% endfor %}", "{{ 'a }}"):
        with pytest.raises(templates.TemplateError):
            templates.compile_template(wrong)


def test_packing_bears_long_blanks_and_odd_rows(spark):
    blanks = " " * 1_000_000
    rows = [(1, blanks, 5), (1, "again", 5), (None, "no id", 5)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int").coalesce(1)).collect()
    ids = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda p: p.start):
        ids[piece.doc_id, piece.doc_tokens] += piece.ids
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    expected = [[*encode(text, add_special_tokens=False).ids, packing.END_OF_DOCUMENT] for _, text, _ in rows]
    assert {k: len(v) // 4 for k, v in ids.items()} == {(doc, len(e)): len(e) for (doc, _, _), e in zip(rows, expected, strict=True)}
    assert np.frombuffer(ids[1, len(expected[0])], "<u4").tolist() == expected[0]
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_packing_holds_only_what_is_left_to_pack(monkeypatch):
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    batches = (pa.RecordBatch.from_pydict({"id": [i], "text": ["a b c " * 100_000]}) for i in range(40))
    packed = packing._packed(None, packing.SEQUENCE_TOKENS, packing.GROUP_SEQUENCES, pa.int64())(batches)
    next(packed)
    tracemalloc.start()
    held = []
    for rows in packed:
        del rows
        held.append(tracemalloc.get_traced_memory()[0])
    tracemalloc.stop()
    # One document has 1.2 MB of ids.
    assert max(held) < 8e6


def test_packing_keeps_every_token_once(spark):
    rows = list(enumerate(TEXTS * 20))
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), sequence_tokens=256).collect()
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    ids, sequences = defaultdict(bytes), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert len(ids[p.doc_id]) == 4 * p.start and len(p.ids) == 4 * p.length
        ids[p.doc_id] += p.ids
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences[p.sequence_id]
        sequences[p.sequence_id] += p.length
    for i, text in rows:
        assert np.frombuffer(ids[i], "<u4").tolist() == [*encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
    assert all(n == 256 or n < 256 and n & (n - 1) == 0 for n in sequences.values())


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [*enumerate(TEXTS), *((100 + i, "x" * (i % 97)) for i in range(2000)), (None, "no id")]
    dealt = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert len(dealt) == len(rows)
    shard_of, slots, load = {}, defaultdict(list), defaultdict(int)
    texts = dict(rows)
    for r in dealt:
        text = texts[r.doc_id] or ""
        assert (r.size, r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        assert shard_of.setdefault(text, r.shard) == r.shard
        slots[r.shard].append(r.slot)
        load[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(load.values()) - min(load.values()) < 3000
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string"), 4).count() == 0


def test_web_archive_records(spark, tmp_path):
    html = "<title>A &amp; B</title><script>var t='</p>'</script><p>One<b> two</b></p><!-- x --><a href='/y?a=1&amp;b'>three</a><p title=\"a>b\">end"
    rows = spark.createDataFrame([(1, "http://h/x", html), (2, None, None), (3, "u", "plain <")], "page_id long, url string, html string")
    records = warc.derive_records(rows)
    found = {(r.page_id, r.record_type): r for r in records.collect()}
    text, described = found[1, "conversion"], json.loads(found[1, "metadata"].content)
    assert text.content == "A & B\nOne two\nthree\nend"
    markup = described["Envelope"]["Payload-Metadata"]["HTTP-Response-Metadata"]["HTML-Metadata"]
    assert markup == {"Title": "A & B", "Metas": [], "Links": [{"path": "A@/href", "url": "/y?a=1&b"}]}
    headers = dict(text.headers)
    assert headers["WARC-Refers-To"] == text.refers_to == described["Envelope"]["WARC-Header-Metadata"]["WARC-Record-ID"]
    assert headers["WARC-Source-Payload-Digest"] == warc.digest(html) and headers["WARC-Block-Digest"] == warc.digest(text.content)
    assert found[2, "conversion"].content == "" and found[3, "conversion"].content == "plain <"
    warc.write_records(records, str(tmp_path / "out"))
    written = b"".join(p.read_bytes() for p in (tmp_path / "out").glob("part-*"))
    count = 0
    while written:
        head, _, rest = written.partition(b"\r\n\r\n")
        size = int(dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])[b"Content-Length"])
        assert head.startswith(b"WARC/1.1\r\n") and rest[size : size + 4] == b"\r\n\r\n"
        written, count = rest[size + 4 :], count + 1
    assert count == 6


def test_header_values_stay_on_their_line_and_digests_are_passed_on(spark):
    # A made-up address that tries to add a header of its own.
    rows = spark.createDataFrame([(1, "http://h/a\r\nX-Own: 1", "<p>a", "sha1:AAAA"), (1, "http://h/b", "<p>b", None)], "page_id long, url string, html string, headers string")
    for record in warc.derive_records(rows, digest_column="headers").collect():
        fields = dict(record.headers)
        first = fields["WARC-Target-URI"] != "http://h/b"
        assert not first or fields["WARC-Target-URI"] == "http://h/a%0D%0AX-Own: 1"
        assert fields["WARC-Source-Payload-Digest"] == ("sha1:AAAA" if first else warc.digest("<p>b"))
    assert warc.derive_records(rows.limit(0)).count() == 0


def test_only_the_content_of_hidden_elements_is_left_out():
    page = "<p>a<svg title='x>y' /><svg/>b<svg-icon name=i></svg-icon>c<template-card><a href='/d'>d</a></template-card><svg width='1'><path/>no</svg>e<SCRIPT\n>no</SCRIPT>f"
    text, markup = warc.read_html(page)
    assert text == "abcdef" and markup["Links"] == [{"path": "A@/href", "url": "/d"}]


def test_pipeline_stages_keep_columns_and_take_odd_rows(spark, data_dir, tmp_path):
    tables = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(150)
    docs = docs.unionByName(docs.limit(20)).selectExpr("*", "'x' as row_key", "'y' as label")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, tables).write.parquet(str(tmp_path / str(number)))
        kept = spark.read.parquet(str(tmp_path / str(number)))
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    assert docs.count() == docs.distinct().count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tables).select("doc_id").distinct().count() > 100
