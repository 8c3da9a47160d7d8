"""Main text of small pages made up for these tests."""

import pytest

from starload.llm.pages import page_blocks


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<article><p>a<p class="share">x<p>b<p>c</article>', "a b c"),
        ('<article><p class="share">x <b>y</b><div>b</div></article>', "b"),
        ('<article><ul><li>a<li class="ad">x<ul><li>y</li></ul>z<li>b</ul>c</article>', "a b c"),
        ('<article><ul><li>a<li class="ad">x</ul>c</article>', "a c"),
        ('<article class="post has-sidebar"><p>a</article>', "a"),
        ('<article>a<div class="content with-sidebar">b</div></article>', "a b"),
        ('<div class="sidebar-page"><article>a</article><p>x</div>', "a"),
        ('<article>a</article><section class="comments"><article>x</article></section>', "a"),
        ('<section class="comments"><article>x</article></section><article>a</article>', "a"),
        ('<article>a</article><aside><article>x</article></aside>', "a"),
        ('<nav>x<article>a &amp; b</article>', "a & b"),
        ('<article>a<p class="share">x</p>b</article>', "a b"),
    ],
)
def test_main_text(page, text):
    assert " ".join(page_blocks(page)[0]) == text
