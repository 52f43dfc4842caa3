"""HTML extraction tests. Pages and hosts are synthetic, and some markup is deliberately malformed."""

import re
from collections import Counter
from functools import reduce
from itertools import product

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from pressbox.llm.html_extraction import extract_articles, infer_wrappers
from pressbox.llm.markup import read_page
from pressbox.llm.wrappers import align, to_expression, from_tokens
from tests.llm import corpus

SCHEMA = "page_id long, url string, html string"

# Each host wraps a headline and paragraphs in its own style of boilerplate.
HOST_TEMPLATES = {
    "semantic.example": (
        "<!DOCTYPE html><title>{title}</title><script>var a='</p>';</script>"
        "<header>{other}</header>"
        "<nav>{menu}</nav><div class='ad'>{other}</div><article><header><h1>{title}</h1></header>"
        "{body}<section id=comments>{comments}</section></article><footer>{other}</footer>"
    ),
    "classes.example": (
        "<div class='cookieNotice'>{other}</div><div class='page with-sidebar'><div class='post-7'>"
        "<h1>{title}</h1><div class=text>{body}</div><form><label>{other}</label></form></div>"
        "<div id='sidebar'>{comments}</div></div><p style='display: none'>{other}</p>"
    ),
    "nameless.example": (
        "<div>Welcome to our site</div><div>{menu}</div><div><h1>{title}</h1>{body}"
        "<div>Tell your friends about this</div></div><div>{comments}</div><div>{other}</div>"
    ),
    "chatty.example": (
        "<div class=c1><p>{other}</div><div class=c2><h1>{title}</h1>{body}</div>"
        "<div class=c3>" + "<div><p>{other} {other} {other}</div>" * 12 + "</div>"
    ),
    "flat.example": (
        "<div><h1>{title}</h1>{body}<div class=k3><h3>{other}</h3>{comments}{comments}</div></div>"
    ),
    "tables.example": (
        "<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>Made of recycled pixels</table>"
    ),
}

# Layouts with misleading class names or tags.
MISLEADING_TEMPLATES = {
    "a state in a name": (
        "<div><h1>{title}</h1></div><div class='content has-sidebar'><div class=text>{body}</div>"
        "<div class=sidebar>{other}</div></div>"
    ),
    "a topic in a name": "<article class='comments-open tag-social'><h2>{title}</h2>{body}",
    "a form as the frame": "<form><div>{menu}</div><div class=b><h2>{title}</h2>{body}</div>",
    "the site as first heading": (
        "<div id=top><h1><a href='/'>Site</a></h1></div>"
        "<div class=c><h2>{title}</h2><div class=b>{body}</div></div>"
    ),
    "the headline in a header": (
        "<header><h1>Site</h1>{menu}</header>"
        "<div class=post><header><h1>{title}</h1></header><div class=e>{body}</div></div>"
    ),
    "the site in a header": "<header><h1>Site</h1></header><article><h2>{title}</h2>{body}",
    "inline adverts": (
        "<article><h1>{title}<span hidden><span>a</span>{other}</span></h1>"
        "<ins class=adsbygoogle>{other}</ins><div><i class=ad>never closed</div>{body}</article>"
    ),
    "comments as a list": (
        "<div><h1>{title}</h1>{body}<h3>{other}</h3><ol>"
        + "<li><div>{title}</div><p>{other}</li>" * 2
    ),
    "a nameless notice": "<main><div class=k7><p>We count visits.</div><h1>{title}</h1>{body}",
}

# Layouts in which one container holds most, but not all, of the article.
UNEVEN_SPLIT_TEMPLATES = [
    "<main><h1>{title}</h1><p>{lead}</p><div class=body><p>{most}</div></main>",
    "<main><div class=top><h1>{title}</h1><p>{most}</div><div class=rest>{end}</div></main>",
    "<main><h1>{title}</h1><p>{lead}</p><article><p>{most}</article></main>",
    "<div class=c><h2>{title}</h2><p>{lead}</p><div class=body><p>{most}</div></div>",
    "<div class=c><h1>{title}</h1><p>{lead}<table><tr><td>{most}</table><p>{end}</div>",
    "<h1>{title}</h1><div class=c><table><tr><td>{most}</table><p>{end}</div>",
    "<div class=top><h1>{title}</h1><p>{lead}</div><div class=body><p>{most}</div>",
    "<div class=c><h1>{title}</h1><section>{most}</section><section>{end}</section></div>",
]

UNCLOSED_DIVS = "<div>" * 1500
DEEPLY_NESTED_TEMPLATES = {
    "furniture after the article": (
        "<article><h1>{title}</h1>" + UNCLOSED_DIVS + "{body}</article>"
        "<div>{other}</div><footer>{other}</footer>"
    ),
    "furniture far down": (
        "<article><h1>{title}</h1>" + UNCLOSED_DIVS + "{body}<aside>{other}</aside>"
        "<div class=comments>" + UNCLOSED_DIVS + "<p>{other}"
    ),
    "the article far down": (
        UNCLOSED_DIVS
        + "<div class=sidebar-layout><div>{other}</div><article><h1>{title}</h1>"
        "{body}<div class=sidebar>"
        + UNCLOSED_DIVS
        + "<p>{other}</article><nav>{other}</nav>"
    ),
}


def make_sentence(num_words, seed):
    return " ".join(corpus.words(num_words, seed))


def make_page_and_article(template, seed):
    title = make_sentence(4, f"title{seed}")
    paragraphs = [make_sentence(60, f"{seed}.{n}") for n in range(2 + seed % 4)]
    html = template.format(
        title=title,
        body="".join(f"<p>{text}" + "</p>" * (seed % 2) for text in paragraphs),
        menu="<ul>"
        + f"<li><a href='/'>{make_sentence(1, seed)}</a>" * (2 + seed % 3)
        + "</ul>",
        comments=f"<div><p>{make_sentence(2, -seed)}<p>{make_sentence(9, -seed)}</div>"
        * (seed % 3),
        other=make_sentence(8, f"other{seed}"),
    )
    return html, "\n".join([title, *paragraphs])


def induce_wrapper(*pages):
    parsed_pages = map(read_page, pages)
    return reduce(
        align, (from_tokens(page.tokens, page.texts) for page in parsed_pages)
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("a <b>b</b>c\n\t d&nbsp;&amp;&#233;&lt;p&gt;", ["a bc d &é<p>"]),
        (
            "<p>one<br>two<P CLASS='a>b'>three</p></p></div>four",
            ["one", "two", "three", "four"],
        ),
        (
            "1 < 2 <!-- <p>no --><style>p{}</style><svg/>yes<script>never ended",
            ["1 < 2 yes"],
        ),
        ("<div>" * 3000 + "deep" + "</div>" * 2000 + "<a href='cut off", ["deep"]),
    ],
)
def test_extracts_text_blocks_from_malformed_html(html, texts):
    assert read_page(html).texts == texts


def test_mismatches_become_repeated_and_optional_groups():
    wrapper = induce_wrapper(
        "<h1>a</h1><ul><li>b</ul><dl><dt>c<dd>d</dl>",
        "<h1>a</h1><h2>e</h2><ul><li>b<li>f<li>g</ul><dl><dt>c<dd>d<dt>h<dd>i<dd>j</dl>",
    )
    assert to_expression(wrapper) == (
        "<h1>#</h1>(<h2>#</h2>)?<ul>(<li>#</li>)+</ul><dl>(<dt>#</dt>(<dd>#</dd>)+)+</dl>"
    )


def test_same_label_siblings_are_distinguished_by_children():
    menu = "<div><ul><li>a</ul></div>"
    suffix = "<h1>b</h1></div><div>c</div>"
    pages = f"{menu}<div>{suffix}", f"{menu}<div><figure>d</figure>{suffix}"
    assert to_expression(induce_wrapper(*pages)) == (
        "<div><ul><li>#</li></ul></div><div>(<figure>#</figure>)?<h1>#</h1></div><div>#</div>"
    )
    assert to_expression(induce_wrapper(pages[0], f"<div>{suffix}")) == (
        "(<div><ul><li>#</li></ul></div>)?<div><h1>#</h1></div><div>#</div>"
    )


def elements(children):
    tags = st.sampled_from(["div", "section", "ul", "h2"])
    return st.builds("<{0}>{1}</{0}>".format, tags, st.lists(children).map("".join))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.recursive(st.just("x<br>"), elements, max_leaves=4)), min_size=1
    )
)
def test_wrapper_matches_all_source_pages_and_preserves_texts(page_fragments):
    pages = ["".join(fragments) for fragments in page_fragments]
    wrapper = induce_wrapper(*pages)
    assert all(
        regex.fullmatch(to_expression(wrapper), to_expression(induce_wrapper(p)))
        for p in pages
    )
    num_texts = sum(len(node.evidence) for root in wrapper for node in root.walk())
    assert num_texts == sum(page.count("x") for page in pages)


def test_extracts_articles_without_boilerplate(spark):
    samples = [
        (host, n, *make_page_and_article(HOST_TEMPLATES[host], n))
        for host in HOST_TEMPLATES
        for n in range(1, 13)
    ]
    cases = [
        (n, f"https://{host}/{n}?a=b", html, text) for host, n, html, text in samples
    ]
    cases += [(n, "https://mixed.example/", html, text) for _, n, html, text in samples]
    single_sample = make_page_and_article(HOST_TEMPLATES["semantic.example"], 99)
    long_text = make_sentence(30_000, "long")
    cases += [
        cases[0],
        (None, "HTTP://user@Lone.example:80", *single_sample),
        *((n, "//copies.example/same", *single_sample) for n in range(5)),
        (1, None, None, ""),
        (2, "", "<nav>only a menu</nav>", ""),
        (3, "plain.example", "no markup  at all", "no markup at all"),
        (4, "http://long.example", f"<p>{long_text}" * 2, f"{long_text}\n{long_text}"),
    ]
    actual = extract_articles(
        corpus.make_dataframe(spark, [case[:3] for case in cases], SCHEMA)
    ).collect()
    assert Counter(actual) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_extracts_exact_article_despite_misleading_markup(spark):
    cases = [
        (n, f"//{name}", *make_page_and_article(template, n))
        for name, template in MISLEADING_TEMPLATES.items()
        for n in range(1, 9)
    ]
    actual = extract_articles(
        corpus.make_dataframe(spark, [case[:3] for case in cases], SCHEMA)
    ).collect()
    assert Counter(actual) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_keeps_article_text_outside_largest_container(spark):
    rows, expected = [], []
    for (host, layout), n in product(enumerate(UNEVEN_SPLIT_TEMPLATES), range(4)):
        word_counts = {
            "title": 4,
            "lead": 20,
            "most": 30 if n else 3000,
            "end": 20,
            "other": 8,
        }
        parts = {
            name: make_sentence(num_words, f"{name}{n}")
            for name, num_words in word_counts.items()
        }
        html = f"<div class=k1>{{other}}</div>{layout}<div class=k2>{{other}}</div>"
        rows.append((len(rows), f"//{host}.example", html.format(**parts)))
        expected.append(
            "\n".join(parts[name] for name in re.findall(r"{(\w+)}", layout))
        )
    actual = extract_articles(corpus.make_dataframe(spark, rows, SCHEMA)).collect()
    assert [row.text for row in sorted(actual)] == expected


def test_removes_boilerplate_at_any_nesting_depth(spark):
    samples = [
        (name, *make_page_and_article(DEEPLY_NESTED_TEMPLATES[name], n))
        for name in DEEPLY_NESTED_TEMPLATES
        for n in range(1, 5)
    ]
    rows = [(n, f"//{name}", html) for n, (name, html, _) in enumerate(samples)]
    actual = extract_articles(corpus.make_dataframe(spark, rows, SCHEMA)).collect()
    assert [row.text for row in sorted(actual)] == [text for *_, text in samples]


def test_host_with_many_layouts_is_sharded_and_joined_without_broadcast(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr("pressbox.llm.html_extraction.MAX_BROADCAST_PLACES", 0)
    samples = [
        make_page_and_article(HOST_TEMPLATES["semantic.example"], n) for n in range(24)
    ]
    rows = [(n, "http://hot.example/", html) for n, (html, _) in enumerate(samples)]
    pages_df = corpus.make_dataframe(spark, rows, SCHEMA)
    wrappers = infer_wrappers(pages_df, max_wrapper_texts=60).dropna().collect()
    assert len(wrappers) > 1 and all(
        re.search("<article>.*<p>#", row.wrapper) for row in wrappers
    )
    actual = sorted(extract_articles(pages_df, max_wrapper_texts=60).collect())
    assert [row.text for row in actual] == [text for _, text in samples]


@pytest.mark.parametrize("max_wrapper_texts", [15, 100, 100_000])
def test_host_sharding_does_not_change_extracted_articles(spark, max_wrapper_texts):
    samples = [
        (host, *make_page_and_article(HOST_TEMPLATES[host], n))
        for host in HOST_TEMPLATES
        for n in range(1, 13)
    ]
    samples += [("mixed.example", html, text) for _, html, text in samples]
    rows = [(n, f"//{host}", html) for n, (host, html, _) in enumerate(samples)]
    actual = extract_articles(
        corpus.make_dataframe(spark, rows, SCHEMA), max_wrapper_texts
    ).collect()
    assert [row.text for row in sorted(actual)] == [text for *_, text in samples]


def test_repeated_text_counts_once_per_page_across_shards(spark):
    repeated_html = "<h2>Refrain</h2><blockquote>Refrain</blockquote><pre>Refrain</pre>"
    rows, expected = [], []
    for n in range(12):
        html, text = make_page_and_article(
            "<div><h1>{title}</h1>{body}" + repeated_html * (n < 5), n
        )
        rows.append((n, "//songs.example", html))
        expected.append(text + "\nRefrain" * 3 * (n < 5))
    actual = extract_articles(
        corpus.make_dataframe(spark, rows, SCHEMA), max_wrapper_texts=40
    ).collect()
    assert [row.text for row in sorted(actual)] == expected


def test_empty_input_returns_no_rows(spark):
    assert extract_articles(corpus.make_dataframe(spark, [], SCHEMA)).collect() == []
