"""Labelled example pages for the main text model.

The pages are made up.  ``data-main`` says whether an element is main content;
elements without it are labelled as their parent is.  The attribute is never a
feature of the model.
"""

_SENTENCE = "The harbour reopened on Monday after three weeks of repairs, and the first boats left before dawn. "
_LONG = _SENTENCE * 3
_MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li><li><a href='/about'>About us</a></li></ul>"
_PARAGRAPHS = f"<h1>Harbour reopens</h1><p>{_LONG}</p><p>Short line.</p><p>{_SENTENCE}</p>"

LABELLED_PAGES = [
    # News page with semantic elements.
    f"<html><head><title>T</title></head><body><header>Daily paper</header><nav>{_MENU}</nav><div class='ad'>Buy two, pay for one.</div>"
    f"<article data-main='yes'>{_PARAGRAPHS}</article><footer>Copyright, all rights reserved. {_SENTENCE}</footer></body></html>",
    # One-line article beside long boilerplate.
    f"<html><body><nav>{_MENU}</nav><div class='ad banner'>{_LONG}</div><article data-main='yes'><h1>Note</h1><p>Closed.</p></article><footer>{_LONG}</footer></body></html>",
    # Article of a heading alone, and one with lists, quotes, tables and links inside.
    f"<html><body><nav>{_MENU}</nav><div class='ad'>{_SENTENCE}</div><article data-main='yes'><h1>Harbour</h1></article><footer>{_SENTENCE}</footer></body></html>",
    f"<html><body><nav>{_MENU}</nav><article data-main='yes'><h1>Guide</h1><h2>Boats</h2><ul><li>Ferry</li><li><a href='/x'>Sailing boat</a></li></ul>"
    f"<blockquote><p>{_SENTENCE}</p></blockquote><table><tr><td>Pier</td><td>Four</td></tr></table><p><a href='/y'>Timetable</a></p><pre>left right</pre>"
    f"<figure><figcaption>The pier.</figcaption></figure><section><h3>More</h3><p>{_LONG}</p></section></article><footer>Contact</footer></body></html>",
    # Blog with a sidebar, share links, related posts and reader comments inside the article.
    f"<html><body><header class='header'><h1>My blog</h1><p>Notes from the coast, every week.</p></header><div class='content'><article class='post' data-main='yes'>{_PARAGRAPHS}"
    f"<div class='share social' data-main='no'><a href='/s'>Share</a></div><aside class='related' data-main='no'><h2>Related</h2>{_MENU}</aside>"
    f"<section class='comments' id='comments' data-main='no'><h2>Comments</h2><div class='comment'><p>{_LONG}</p></div><div class='comment'><p>Thanks!</p></div></section></article></div>"
    f"<aside class='sidebar'><h2>Archive</h2><p>{_SENTENCE}</p>{_MENU}</aside><footer class='footer'><p>{_SENTENCE}</p></footer></body></html>",
    # Old-style page made of div elements.
    f"<html><body><div id='header'><p>Town news</p></div><div id='menu' class='navigation'>{_MENU}</div><div id='main' class='content' data-main='yes'><h1>Harbour</h1><p>{_LONG}</p>"
    f"<div class='text'><p>{_SENTENCE}</p></div></div><div id='sidebar'><p>{_SENTENCE}</p></div><div id='comments'><p>{_LONG}</p></div><div id='footer'><p>Contact us</p></div></body></html>",
    # Notices, forms, popups and adverts around a main element; the article has its own header and footer.
    f"<html><body><div class='cookie notice' role='alert'><p>We use cookies. {_LONG}</p></div><main data-main='yes'><article><header data-main='no'><p>By A. Writer</p></header>{_PARAGRAPHS}"
    f"<footer data-main='no'><p>Filed under harbour</p></footer></article><form class='newsletter' data-main='no'><p>Sign up for our letter. {_SENTENCE}</p></form></main>"
    f"<div class='popup modal'><p>{_SENTENCE}</p></div><div class='advert sponsored promo'><p>{_LONG}</p></div><form><p>Search this site</p></form></body></html>",
    # Bare pages: paragraphs straight in the body.
    f"<html><body><h1 data-main='yes'>Harbour</h1><p data-main='yes'>{_LONG}</p><p data-main='yes'>{_SENTENCE}</p></body></html>",
    f"<html><body><nav>{_MENU}</nav><h1 data-main='yes'>Harbour</h1><p data-main='yes'>{_LONG}</p><div class='ads'><p>{_SENTENCE}</p></div><footer><p>{_LONG}</p></footer></body></html>",
]


def _layout(outer: str, inner: str, after: str, tag: str = "div", body: str = "div") -> str:
    """A page whose article is told by its place and its text, not by the names of its elements."""
    return (
        f"<html><body><header><p>Town news</p></header><nav>{_MENU}</nav><{tag} class='{outer}'><{body} class='{inner}' data-main='yes'>{_PARAGRAPHS}"
        f"<div class='{after}' data-main='no'><h3>Comments</h3><div><p>{_SENTENCE}</p></div><div><p>Thanks!</p></div></div></{body}>"
        f"<aside><p>{_SENTENCE}</p>{_MENU}</aside></{tag}><footer><p>{_SENTENCE}</p></footer></body></html>"
    )


# Names of elements around an article, of the article, and of the reader comments in it; names of one repeated letter mean nothing.
_NAMES = [
    ("wrapper", "story", "comments"), ("page", "entry-content", "replies"), ("container", "post-body", "responses"), ("row", "col", "discussion"),
    ("layout", "article-text", "comment-list"), ("site", "entry", "reader-comments"), ("outer", "body-copy", "disqus"), ("grid", "cell", "feedback"),
]
LABELLED_PAGES += [_layout(*names) for names in _NAMES]
LABELLED_PAGES += [_layout(first * 3, first * 4, names[2], tag) for first, names in zip("abcdefgh", _NAMES) for tag in ("div", "main")]
LABELLED_PAGES += [_layout(first * 3, first * 4, names[2], "main", "article") for first, names in zip("ijklmnop", _NAMES)]
# Comments without a heading, behind a part of the article in an element without a name.
LABELLED_PAGES += [
    f"<html><body><nav>{_MENU}</nav><article data-main='yes'>{_PARAGRAPHS}<section><h3>More</h3><p>{_LONG}</p></section><{tag} class='{names[2]}' data-main='no'><p>{_LONG}</p><p>Thanks!</p></{tag}></article><footer>Contact</footer></body></html>"
    for names in _NAMES
    for tag in ("div", "aside")
]
# Hardly any text at all.
LABELLED_PAGES += [
    "<article data-main='yes'><p>Closed.</p></article>",
    "<article data-main='yes'><p>Closed.</p><p>Open on Monday.</p></article>",
    "<p data-main='yes'>Closed.</p>",
    "<html><body><p data-main='yes'>Closed.</p><p data-main='yes'>Open on Monday.</p></body></html>",
]
# The varied pages above count three times, or the many alike would outweigh them.
LABELLED_PAGES += [p for p in LABELLED_PAGES[:9] for _ in range(2)] + ["<p data-main='yes'>Open.</p>"] * 4
