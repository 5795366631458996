"""Operators on pages, chats and vectors. All rows are made up for the tests."""

import base64
import hashlib
import io
import itertools
import os
import time
import tracemalloc
import zipfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.llm import archives, chat_format, page_text, url_rules, vector_search
from marketlens.llm.page_blocks import Element, text_blocks
from marketlens.llm.page_samples import MARK, labelled_pages
from marketlens.llm.zip_directory import data_start, members

PAGES = [
    (1, "http://A.example.net/en/x?q#f", "<article><h1>Title</h1><p>One &amp;\n two<br>three</p></article><footer>&copy; x</footer>"),
    (2, "https://a.example.net", None),
    (3, None, ""),
    (4, "no scheme", "<article><p>" + "long text " * 50_000 + "</p></article>"),
    (5, "ftp://x.com/de/\n1", "<article><p>" + "long text " * 50_000 + "</p></article>"),
    (6, "http://badexample.net/en/", "<nav><a href=/>Home</a></nav><main><p>Text a < b.<p>More</main><div class=comments><p>Nice one!</p></div>"),
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(*page, "clash", "clash") for page in PAGES]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string, text string, rule string")


def test_pages_come_back_from_their_archives(pages, scratch):
    packages = archives.write_packages(pages, os.path.join(scratch, "packages"), package_bytes=500)
    got = {row.page_id: row for row in archives.read_records(packages, range_bytes=100).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), got[page_id]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload is None or bytes(row.payload) == payload
    assert {i: row.refers_to for i, row in got.items() if row.record_type == "revisit"} == {2: 3, 4: 5}
    full = archives.write_packages(pages, os.path.join(scratch, "full"), min_revisit_bytes=1)
    assert archives.read_records(full).filter("record_type = 'revisit'").count() == 1
    assert archives.read_records(archives.write_packages(pages.limit(0), os.path.join(scratch, "none"))).count() == 0


@pytest.mark.parametrize("count", [0, 3, 70_000])
def test_zip_directory_with_and_without_wide_fields(count):
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as zipped:
        zipped.comment = b"PK\x05\x06 in the comment"
        for i in range(count):
            zipped.writestr(f"{i}.txt", str(i))
    data = file.getvalue()
    read = lambda start, length: data[start : start + length]
    found = members(read, len(data))
    assert [m.name for m in found] == [f"{i}.txt" for i in range(count)]
    for member in found[-2:]:
        at = data_start(read, member)
        assert f"{read(at.start, at.size).decode()}.txt" == member.name


def test_article_text_of_odd_pages(pages):
    rows = {row.page_id: row for row in page_text.extract_main_text(pages).collect()}
    assert rows[1].text == "Title\n\nOne & two three" and rows[1].n_chars == len(rows[1].text)
    assert rows[2].text == rows[3].text == ""
    assert rows[4].text == ("long text " * 50_000).strip()
    assert rows[6].text == "Text a < b.\n\nMore"


def test_icons_and_custom_elements_do_not_hide_the_text_after_them(spark):
    icons = '<svg class="icon"/><svg-icon name="menu"></svg-icon><svg aria-label="a > b" />'
    card = "<template-card><p>Three</p></template-card>"
    drawing = "<svg viewBox='0 0 1 1'><path d=''/><text>hidden</text></svg><script>hidden</script><template\n>hidden</template>"
    page = f"{icons}<article><h1>One</h1><p>Two <svg/>words</p>{card}{drawing}<p>Four</p></article>"
    blocks = page_text.text_blocks(page, page_text.Element("", (), None))
    assert [block.text for block in blocks] == ["One", "Two words", "Three", "Four"]
    article = f"{icons}<article><h1>Title</h1><p>Text</p></article>"
    rows = spark.createDataFrame([(1, "", article)], "page_id long, url string, html string")
    assert page_text.extract_main_text(rows).first().text == "Title\n\nText"


def test_article_blocks_of_unseen_layouts():
    labeller = page_text.BlockLabeller.train(labelled_pages(600))
    wrong = total = 0
    for page in labelled_pages(200, seed=5):
        blocks = page_text.text_blocks(page, page_text.Element("", (), None))
        want = {block.text.replace(MARK, "") for block in blocks if MARK in block.text}
        got = set(labeller.main_blocks([block._replace(text=block.text.replace(MARK, "")) for block in blocks]))
        wrong, total = wrong + len(want ^ got), total + len(blocks)
    assert wrong < 0.02 * total


def test_url_verdicts(pages):
    rules = [url_rules.Rule("net/", "block"), url_rules.Rule("example.net/en/", "allow"), url_rules.Rule("com/d", "block")]
    rows = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in url_rules.judge_urls(pages, rules).collect()}
    assert rows == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"),
        2: ("a.example.net", "", None, "allow"),
        3: ("", "", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("x.com", "/de/\n1", "com/d", "block"),
        6: ("badexample.net", "/en/", "net/", "block"),
    }


def test_control_strings_are_escaped_reversibly(spark):
    texts = ["".join(t) for n in range(5) for t in itertools.product(["<", "[", "\\", "|", "s>", "INST]"], repeat=n)]
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("e", chat_format.escape(F.col("t")))
    assert df.filter(chat_format.unescape(F.col("e")) != F.col("t")).count() == 0
    assert df.filter(F.col("e").rlike(r"<\||</?s>|\[/?INST\]")).count() == 0


def test_chat_parts_and_loss_mask(spark):
    part = lambda kind, text=None, source=None, tokens=None: (kind, text, source, tokens)
    turns = [
        (1, 1, "assistant", [part("text", "A <|end|> cat")]),
        (1, 0, "user", [part("text", "What is "), part("image", source="cat.png"), part("audio", source="a.wav", tokens=9)]),
        (1, None, None, None),
        (2, 0, "assistant", [part("text")]),
    ]
    df = spark.createDataFrame(turns, f"conv_id long, turn int, role string, parts {chat_format.PARTS}")
    chats = {row.conv_id: row for row in chat_format.format_chats(df).collect()}
    assert chats[1].formatted == (
        "<|turn|><|body|><|end|><|turn|>user<|body|>What is <|image|><|audio|><|end|>"
        "<|turn|>assistant<|body|>A <\\|end|> cat<|end|>"
    )
    assert [tuple(a) for a in chats[1].attachments] == [("image", "cat.png", 256), ("audio", "a.wav", 9)]
    assert chats[1].attached_tokens == 265
    digests = {row.conv_id: row for row in chat_format.chat_digests(df).collect()}
    assert (digests[1].n_turns, digests[1].loss_chars) == (3, len("A <|end|> cat"))
    assert digests[1].loss_sha256 == hashlib.sha256(b"A <|end|> cat").hexdigest()
    assert (digests[2].n_turns, digests[2].loss_chars) == (1, 0)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32)
    vectors[100:400] = vectors[0]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for row in vector_search.nearest_neighbours(df, 50, block_rows=256).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append(row.vec_id)
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    found = 0
    for query in range(0, 3000, 50):
        scores = np.round(unit @ unit[query], 9)
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:5]
        found += len(set(order) & set(got[query]))
        if 100 <= query < 400:
            assert got[query] == order
    assert len(got) == 60 and found >= 0.9 * 5 * 60
    assert vector_search.nearest_neighbours(df.limit(0), 50).count() == 0


def test_many_queries_of_a_block_are_compared_in_parts(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(600, 8)))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")

    def search(**how):
        found = vector_search.nearest_neighbours(df, 2, block_rows=100, **how)
        return sorted(map(tuple, found.select("query_id", "rank", "vec_id").collect()))

    assert search(group_queries=10) == search()
    ordered = df.selectExpr("vec_id as group_id", "embedding", "true as asked", "int(vec_id / 100) as block")
    queries, copies = vector_search._meetings(ordered, used=6, reach=6, parts=20)
    assert queries.count() == 6 * 600 and copies.count() == 20 * 600
    assert queries.groupBy("block", "part").count().agg(F.max("count")).first()[0] < 60


def test_memory_of_a_comparison_does_not_grow_with_the_queries():
    rng = np.random.default_rng(5)
    frame = lambda n: pd.DataFrame({"group_id": range(n), "embedding": list(rng.normal(size=(n, 8)))})
    queries, block = frame(20_000), frame(1000)
    tracemalloc.start()
    found = vector_search._best_of_block(queries, block, 12)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # All scores at once would be 160 MB.
    assert len(found) == 12 * 20_000 and peak < 50e6


def test_vectors_of_two_lengths_find_their_own_kind(spark):
    rows = [(i, [1.0, float(i), 2.0]) for i in range(20)] + [(100 + i, [float(i), 1.0]) for i in range(4)]
    for kind in ("float", "double"):
        vectors = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>")
        found = {}
        for row in vector_search.nearest_neighbours(vectors, query_every=50).collect():
            found.setdefault(row.query_id, []).append(row.vec_id)
        assert found == {0: [1, 2, 3, 4, 5], 100: [101, 102, 103]}


def test_deeply_nested_page_takes_time_in_step_with_its_length():
    # A broken page, made up for the test: 40,000 elements that are never closed.
    labeller = page_text.BlockLabeller.train(labelled_pages(50))
    page = "".join(f'<div class="box{i}">word ' for i in range(40_000))
    started = time.process_time()
    blocks = text_blocks(page, Element("", (), None))
    labeller.main_blocks(blocks)
    assert len(blocks) == 40_000 and time.process_time() - started < 10


def test_closing_tags_end_the_innermost_element_of_their_kind():
    blocks = text_blocks("<ul><li>a<table><tr><td>b<li>c</table>d<li>e</ul>f</div>g", Element("", (), None))
    tags = []
    for block in blocks:
        at, above = block.element, []
        while at.parent:
            above.append(at.tag)
            at = at.parent
        tags.append((block.text, " ".join(above[::-1])))
    assert tags == [("a", "ul li"), ("b", "ul li table tr td"), ("c", "ul li table tr td li"), ("d", "ul li"), ("e", "ul li"), ("f", ""), ("g", "")]
