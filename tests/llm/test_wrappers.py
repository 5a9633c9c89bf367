from aftersale.llm.corpus import PAGES_SCHEMA
from aftersale.llm.markup import extract_text_blocks
from aftersale.llm.wrappers import (
    align,
    extract_articles,
    infer_wrappers,
    infer_page_wrapper,
)
from tests.llm.samples import make_random_text, table


def extract_texts(spark, cases, **options):
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    return [
        row.text
        for row in sorted(
            extract_articles(table(spark, rows, PAGES_SCHEMA), **options).collect()
        )
    ]


def make_site_page(host, page_num, anchors=(), container_attrs="class=x2"):
    headings = {anchor: f"Part {anchor} of {page_num}" for anchor in anchors}
    html = (
        f"<div class=x1>{make_random_text(7, 200)}</div><div {container_attrs}><h1>Title {page_num}</h1><p>{make_random_text(page_num, 30)}"
        + "".join(f"<h2 id={anchor}>{text}</h2>" for anchor, text in headings.items())
        + f"<div class=x3>Tell a friend</div></div><div>{make_random_text(page_num + 50, 3)}</div>"
    )
    return (
        f"https://{host}.example/{page_num}",
        html,
        " ".join(
            [f"Title {page_num}", make_random_text(page_num, 30), *headings.values()]
        ),
    )


def test_alignment_infers_slots_and_optional_and_repeated_elements():
    pages = ["<h2>News</h2><h1>A</h1><p>a<p>b", "<h2>News</h2><h1>B</h1><h3>c</h3><p>d"]
    wrapper = align(*(infer_page_wrapper(extract_text_blocks(page)) for page in pages))
    assert (
        str(wrapper) == "<h2>#constant</><h1>#slot</>(<h3>#constant</>)?(<p>#slot</>)+"
    )


def test_infers_host_template_without_semantic_class_names(spark):
    cases = []
    for n in range(6):
        body = [make_random_text(10 * n + part, 12) for part in range(1 + n % 3)]
        html = (
            f"<div><a href='/'>{make_random_text(n + 99, 60)}</a></div><div class=x1>{make_random_text(7, 200)}</div>"
            f"<div class=x2><h1>Title {n}</h1><p>{'<p>'.join(body)}<div class=x3>Tell a friend</div></div>"
            f"<div>{make_random_text(n + 50, 3)}</div>"
        )
        cases.append(
            (f"https://Site.example/{n}", html, " ".join([f"Title {n}", *body]))
        )
    assert extract_texts(spark, cases) == [expected for *_, expected in cases]
    assert extract_texts(spark, cases, broadcast_bytes=0) == [
        expected for *_, expected in cases
    ]


def test_oversized_page_does_not_affect_other_pages_on_same_host(spark):
    index_html = "".join(
        f"<h2 id=a{k}>Entry</h2><p>{make_random_text(k, 5)}" for k in range(1500)
    )
    index_text = " ".join(f"Entry {make_random_text(k, 5)}" for k in range(1500))
    cases = [
        make_site_page(host, n)
        for host in ("plain", "alike", "unlike", "declared")
        for n in range(6)
    ]
    cases.append(make_site_page("alike", 6, [f"a{k}" for k in range(1500)]))
    cases.append(("https://unlike.example/index", index_html, index_text))
    cases.append(
        (
            "https://declared.example/index",
            f"<article>{index_html}</article>",
            index_text,
        )
    )
    assert [
        url
        for (url, _, expected), actual in zip(
            cases, extract_texts(spark, cases), strict=True
        )
        if actual != expected
    ] == []


def test_infers_template_with_thousands_of_shared_element_ids(spark):
    cases = [
        make_site_page("rich", n, [f"a{n // 2}x{k}" for k in range(3)])
        for n in range(2200)
    ]
    assert [
        url
        for (url, _, expected), actual in zip(
            cases, extract_texts(spark, cases), strict=True
        )
        if actual != expected
    ] == []


def test_unique_element_ids_collapse_to_one_wildcard_per_tag(spark):
    cases = [
        make_site_page("anchors", n, [f"a{n}x{k}" for k in range(30)], f"id=story{n}")
        for n in range(40)
    ]
    wrappers = infer_wrappers(
        table(spark, [(None, url, html) for url, html, _ in cases], PAGES_SCHEMA)
    )
    assert [row.expression for row in wrappers.collect()] == [
        "<div x1>#constant</><div *><h1>#slot</><p>#slot</>(<h2 *>#slot</>)+<div x3>#constant</></><div 1>#slot</>"
    ]
    cases.append(
        (
            "https://lone.example/",
            f"<div id=a>Hello</div><div id=b>{make_random_text(1, 30)}</div>",
            make_random_text(1, 30),
        )
    )
    assert extract_texts(spark, cases, broadcast_bytes=0) == [
        expected for *_, expected in cases
    ]


def test_edge_case_pages(spark):
    full_page = (
        '<title>T</title><script>var t="</p>";</script><nav>menu</nav><!-- <p>x --><div class="ad">buy</div>'
        '<article><h1>A &amp;\n B</h1><p title="a>b">un<b>bro</b>ken<br>1 < 2 &lt;i&gt;<p hidden>no</p>'
        '<section id="comments"><article><p>First!</article></section></article><footer>c</footer>'
    )
    cases = [
        (None, None, ""),
        ("x", "", ""),
        (None, full_page, "A & B unbroken 1 < 2 <i>"),
        (None, "bare", "bare"),
    ]
    cases += [("http://copies.example/", full_page, "A & B unbroken 1 < 2 <i>")] * 4
    cases += [
        ("http://deep.example/", "<div>" * 5000 + "deep &#" + "9" * 5000, "deep �")
    ]
    cases += [
        ("http://long.example/", "<p>word</p>" * 20_000, " ".join(["word"] * 20_000))
    ]
    assert extract_texts(spark, cases) == [expected for *_, expected in cases]


def test_duplicate_rows_and_empty_tables(spark):
    pages = table(spark, [(None, "http://a.example", "<p>a")] * 2, PAGES_SCHEMA)
    assert [row.text for row in extract_articles(pages).collect()] == ["a", "a"]
    assert extract_texts(spark, []) == []
