"""The fast tokenizer builds the same tree as the standard library parser."""

import gc
import os

import pandas as pd
import pytest

from quaywise.operators import dom


def _standard(html):
    b = dom._Builder()
    b.feed(html)
    b.close()
    return b.finish()


def _slow(html):
    b = dom._Builder()
    b.feed(html)
    b.close()
    return b.root


def _dump(el):
    out = []

    def rec(e):
        out.append(("<", e.tag, tuple(sorted((k, str(v)) for k, v in e.attrs.items()))))
        for c in e.children:
            out.append(("s", c[0], c[1]) if isinstance(c, list) else rec(c))
        out.append((">", e.tag))

    rec(el)
    return out


TRICKY = [
    "<p>a < b &amp; c &lt;d&gt; &notanentity; &#65;</p>",
    "<div class=badge data-x='1>2' title=\"q\" hidden>t</div>",
    "<script>if (a<b) { x = '</div>'; }</script><p>after</p>",
    "<style>p{}</STYLE ><p>x</p>",
    "<!-- c -- ><!--x--><p>y</p><!DOCTYPE html>",
    "<br/><img src=x/><a href=/p>l</a></br></p>",
    "<?php echo 1 ?><p>pi</p>",
    "<! bogus><p>b</p>",
    "<p>tail <",
    "<script>never closed",
    "<td>a<td>b</tr></table>",
    "<P CLASS='Badge'>Upper</P>",
]


@pytest.mark.parametrize("html", TRICKY)
def test_tricky_markup_same_tree(html):
    assert _dump(dom.build_tree(html)) == _dump(_slow(html))


def test_stored_pages_same_tree(data_dir):
    pages = pd.read_parquet(os.path.join(data_dir, "odd", "detail_pages.parquet"), columns=["html"])
    for html in pages["html"].dropna():
        assert _dump(dom.build_tree(html)) == _dump(_slow(html))


CELLS = "<td>a</td><td> b </td><td></td>"
ROWS = [
    f"<table><tr>{CELLS}</tr></table>",
    f"<table>x<tr>\n{CELLS}\n </tr>y</table>",
    f"<table><tr>{CELLS}<th>Layanan</th></tr><tr class=\"Layanan\">{CELLS}</tr></table>",
    f"<table><tr><td>o</td><td><table><tr>{CELLS}</tr></table></td><td>p</td></tr></table>",
    f"<table><tr><td>A &amp; B</td>{CELLS}</tr><tr><td>a<td>b</tr><tr><td>a</th></td></tr></table>",
    f"<table><tr><td>Captain</td><td class=\"badge\">S</td></tr><tr>{CELLS}</tr></table>",
    f"<b>Nakhoda</b><tr>{CELLS}</tr><span class=badge>S</span>",
    f"<table><tr>{CELLS}</tr>\n <tr><th>Layanan</th></tr> x <tr>{CELLS}</tr></table><tr>{CELLS}</tr>",
    f"<div><b>Nakhoda</b></div><tr><td class=\"a badge\">S</td></tr><h1>t<tr>{CELLS}</tr></h1>",
    "<table><tr></tr><tr><td title=\"1\">a</td></tr><tr><td title='<'>a</td></tr><track><tr><td>open",
]


@pytest.mark.parametrize("html", ROWS + TRICKY)
def test_rows_read_whole_give_the_same_content(html):
    assert dom.parse_page(html) == dom._content(_standard(html))


def test_stored_pages_same_content(data_dir):
    pages = pd.read_parquet(os.path.join(data_dir, "odd", "detail_pages.parquet"), columns=["html"])
    for html in pages["html"].dropna():
        assert dom.parse_page(html) == dom._content(_standard(html))


def test_plain_cells_take_no_elements():
    page = dom._build(f"<table>{f'<tr>{CELLS}</tr>' * 50}</table>", whole_rows=True)
    assert len(page.elements) == 51


def test_trees_are_freed_without_the_garbage_collector():
    gc.collect()
    for html in TRICKY:
        dom.parse_page(html)
    assert gc.collect() == 0
