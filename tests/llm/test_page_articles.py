"""What belongs to an article stays, however it is linked or marked. All pages are made up."""

import pytest

from tidewater.llm.html_text import main_text

TEXT = "This is the text of an article and it has enough of the common words for all of us to read it."


def test_links_inside_an_article_stay():
    sources = "".join(f'<li><a href="/{i}">Source number {i}</a></li>' for i in range(3))
    quoted = f'<p><a href="/q">{TEXT}</a></p>'
    page = f'<nav><a href="/">Home</a></nav><article><h1><a href="/x">A title</a></h1><p>{TEXT}</p>{quoted}<ul>{sources}</ul></article><footer>End</footer>'
    assert main_text(page) == "\n".join(["A title", TEXT, TEXT, *(f"Source number {i}" for i in range(3))])


@pytest.mark.parametrize("head", ["<head><title>T</title>", "<head><meta charset=utf-8><script>var a = '<p>';</script>", "<title>T</title>", ""])
def test_tags_that_may_be_left_out(head):
    assert main_text(f"<html>{head}<article><h1>A title</h1><p>{TEXT}</article>") == f"A title\n{TEXT}"


@pytest.mark.parametrize("unclosed", ["<select><option>One<option>Two", "<button>Press"])
def test_unclosed_choices_end_with_the_next_paragraph(unclosed):
    assert main_text(f"<article>{unclosed}<p>{TEXT}</p></article>") == TEXT


def test_frames_inside_an_article_go():
    frames = f'<div class="ad"><p>{TEXT}</p></div><aside>{TEXT}</aside><section class="comments"><article>{TEXT}</article></section>'
    assert main_text(f"<article><p>{TEXT}</p>{frames}</article>") == TEXT
