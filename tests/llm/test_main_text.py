"""Main text of made-up pages, with the expected texts written out."""

from __future__ import annotations

import time

import pytest

from careline.llm.main_text import default_model, extract

FIRST = "The river rose for three days before the old bridge gave way, and nobody in the town slept that night."
SECOND = "By morning the water had gone, and people walked along the bank to see what was left of their gardens."


@pytest.mark.parametrize("between", [
    "", "<div><button>Share</div>", "<div><select><option>One</div>", "<div><noscript>Turn on scripts</div>", "<template><div>x</div></template>",
    "<object>a<object>b</object>c</object>", "<button>One<button>Two</button>", "<button><div>Menu</div></button>", "</section></li></td>",
    "<!-- <p>An old note that nobody should ever see in the text of this page again.</p> -->", "<div><svg><title>x</svg></div>",
])
def test_text_after_odd_markup_stays(between):
    page = f"<html><body><article><h1>Flood</h1><p>{FIRST}</p>{between}<p>{SECOND}</p></article></body></html>"
    assert extract(page, default_model()) == f"Flood\n\n{FIRST}\n\n{SECOND}"


def test_references_and_white_space():
    page = f"<article><p>Caf&eacute; &amp;\n  bar&#33;&nbsp;{FIRST}</p><p> </p><p>{SECOND}</p></article>"
    assert extract(page, default_model()) == f"Café & bar! {FIRST}\n\n{SECOND}"


def test_nothing_to_read():
    assert [extract(p, default_model()) for p in (None, "", "<", "<p></p>", "<script>var x = 1;</script>")] == [""] * 5


def test_deep_pages_take_linear_time():
    began = time.perf_counter()
    extract("<div>" * 20_000 + "</p>" * 20_000, default_model())
    assert time.perf_counter() - began < 10
