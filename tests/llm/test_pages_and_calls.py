"""Archives, page texts and tool calls."""

import base64
import hashlib
import uuid

import pytest

from winback.llm import main_text, tool_calls, warc
from winback.plans.store import shared_folder


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 20])
def test_archives_read_back_exactly(spark, chunk_bytes):
    pages = [(1, "u", "a\r\n\r\n\r\nb\r\n"), (2, None, None), (3, "a b\n", ""), (4, "u", "\r\n" * 30), (5, "u", "é" * 40), (9, "u", "é" * 40), (None, "u", "é" * 40)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = warc.archive(frame, f"{shared_folder(spark)}/{uuid.uuid4().hex}", 0, chunk_bytes).collect()
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    first = {9: 5, None: 5, 3: 2}
    want = {(i, len((h or "").encode()), digest(h), "revisit" if i in first else "response", first.get(i)) for i, _, h in pages}
    assert {tuple(r) for r in got} == want and len(got) == len(pages)


def test_main_text_keeps_the_article_alone():
    page = """<html><head><title>T</title><script>var t="</p><p>no";</script></head><body><header><h1>Site</h1></header>
    <div class="menu"><a href=/>Home</a></div><div id=text><h2>Head &amp; line</h2><p>A long text, that counts. And <b>more</b>
    of it.<p>Short.<ul><li>one<li>two</ul><div class="comments"><p>What a reader says, at length, with many words.</p></div></div>
    <div id=right><ul><li><a>link one</a><li><a>link two</a></ul></div><form>Name</form><footer>&copy; us</body>"""
    assert main_text.main_text(page) == "Head & line\nA long text, that counts. And more of it.\nShort.\none\ntwo"
    assert [main_text.main_text(p) for p in (None, "", "<nav>x</nav>", "plain")] == ["", "", "", "plain"]


@pytest.mark.parametrize(
    "wrapper",
    ['<div class="content has-sidebar">{}</div>', "<div class='no-sidebar'>{}</div>", '<form id="aspnetForm">{}</form>', '<div class="widget">{}</div>', '<span class="widget">{}</span>'],
)
@pytest.mark.parametrize("element", ["article", "div"])
def test_names_around_the_article_do_not_drop_it(wrapper, element):
    text = "A long text, that counts. And more of it, too."
    article = f"<{element}><h1>Title</h1><p>{text}</p><p>{text}</p></{element}>"
    beside = '<div class="sidebar"><p>Beside, it.</p></div><div class="comments-area"><article><p>' + "What readers say, at length. " * 9 + "</p></article></div>"
    assert main_text.main_text(f"<body>{wrapper.format(article + beside)}</body>") == f"Title\n{text}\n{text}"


@pytest.mark.parametrize("section", ["section id=s{}", 'div class="part" id="s{}"'])
@pytest.mark.parametrize("around", ["article", "div id=text"])
def test_an_article_of_unequal_sections_stays_whole(section, around):
    paragraph = lambda chars, marks: ("word " * (chars // 5 // marks)).strip() + ". "
    texts = [(paragraph(n, m) * m).strip() for n, m in [(600, 8), (600, 8), (150, 2), (150, 2), (150, 2)]]
    sections = "".join(f"<{section.format(i)}><h2 id=h{i}>Part {i}</h2><p>{t}</p></{section.split()[0]}>" for i, t in enumerate(texts))
    page = f"<body><{around}><h1>Title</h1>{sections}</{around.split()[0]}><div id=right><ul><li><a>link one</a><li><a>link two</a></ul></div></body>"
    assert main_text.main_text(page).split("\n") == ["Title", *(line for i, t in enumerate(texts) for line in (f"Part {i}", t))]


def test_an_article_may_consist_of_named_widgets():
    text = "A long text, that counts. And more of it, too."
    widget = '<div class="elementor-widget elementor-widget-{}">{}</div>'
    page = widget.format("heading", "<h1>Title</h1>") + widget.format("text", f"<p>{text}</p>") * 3 + widget.format("menu", "<p>Home, sweet.</p>")
    assert main_text.main_text(f"<body><div>{page}</div></body>").split("\n")[-3:] == [text] * 3


@pytest.mark.parametrize("title", ["<h1><a href=/post>Title</a></h1>", "<header><h1><a href=/post>Title</a></h1></header>"])
def test_headings_that_are_links_stay_and_lists_of_links_go(title):
    text = "A long text, that counts. And more of it, too."
    article = f"<article>{title}<p>{text}</p><section id=a><h2><a href=#a>Part</a></h2><p>{text}</p></section></article>"
    beside = "<div id=right><h3><a href=/1>Other post</a></h3><ul><li><a>link one</a><li><a>link two</a></ul></div>"
    assert main_text.main_text(f"<body>{beside}{article}{beside}</body>") == f"Title\n{text}\nPart\n{text}"


def test_a_short_introduction_of_its_own_stays():
    text = "A long text, that counts. And more of it, too. " * 5
    page = f"<div id=top><p>Site</p></div><h1>Title</h1><div class=lead><p>In short.</p></div><div class=links><a>x</a></div><div class=body><p>{text}</p><p>{text}</p></div><div class=end><p>Us</p></div>"
    assert main_text.main_text(f"<body>{page}</body>") == "\n".join(["Title", "In short.", text.strip(), text.strip()])


def test_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls; they come out of order, and some are wrong on purpose.
    calls = [(1, 5, "b", "a", "f", '{"y": 2, "x":"s"}'), (1, 0, "a", None, "f", '{"x":1}'), (2, 0, "p", "q", "f", "nope"), (2, 1, "q", "p", "g", "{}")]
    calls += [(3, i, f"c{i}", f"c{i - 1}" if i else None, "f", '{"x":"s"}') for i in range(40)]
    calls = spark.createDataFrame(calls, "conv_id long, turn int, call_id string, after_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 1, "a", "ok"), (1, 6, "b", "ok"), (4, 1, "z", None)], "conv_id long, turn int, call_id string, content string")
    schemas = spark.createDataFrame([("f", "x", "string", True), ("f", "y", "integer", False)], "name string, parameter string, type string, required boolean")
    rows = tool_calls.linked_calls(calls, results, schemas).orderBy("conv_id", "step", "turn").collect()
    assert [(r.step, r.kind, r.call_id, r.problems) for r in rows if r.conv_id == 1] == [
        (0, "call", "a", ["wrong type of x"]),
        (1, "result", "a", []),
        (2, "call", "b", []),
        (3, "result", "b", []),
    ]
    assert next(r.message for r in rows if r.call_id == "b") == '{"arguments":{"x":"s","y":2},"id":"b","name":"f"}'
    assert all("depends on itself" in r.problems and r.step is None for r in rows if r.conv_id == 2)
    assert [r.step for r in rows if r.conv_id == 3] == [2 * i for i in range(40)]
    assert [r.problems for r in rows if r.conv_id == 4] == [["no call"]]


def test_whole_numbers_are_integers_and_other_columns_are_ignored(spark):
    # Made-up calls.
    values = ["1", "1.0", "1e2", "1.5", '"1"', "true", "null", "[1]", "123456789012345678901234567890"]
    calls = [(1, i, f"c{i}", None, "f", f'{{"n":{v}}}', 7, "x") for i, v in enumerate(values)]
    schema = "conv_id long, turn int, call_id string, after_id string, name string, arguments string, level int, answered string"
    calls = spark.createDataFrame(calls, schema)
    results = calls.selectExpr("conv_id", "turn", "call_id", "'ok' as content", "1 as in_cycle", "2 as level")
    schemas = spark.createDataFrame([("f", "n", "integer", True)], "name string, parameter string, type string, required boolean")
    rows = tool_calls.linked_calls(calls, results, schemas).where("kind = 'call'").collect()
    assert {values[r.turn] for r in rows if r.problems} == {"1.5", '"1"', "true", "null", "[1]"}
    assert tool_calls.linked_calls(calls.limit(0), results.limit(0), schemas).count() == 0
