"""Small web pages whose main text is marked, for training the page model.

The pages and all text in them are made up. ``data-main`` marks an element
that holds main text and ``data-rest`` one that does not; both hold for
everything below until the other mark appears. Page roots are rest.
"""

from __future__ import annotations

_SENTENCES = (
    "The harbour opened again on Monday, and boats left before dawn.",
    "Nobody had expected the bridge to hold, but it did; the engineers were proud.",
    "In the second year the orchard gave twice as much fruit.",
    "She wrote three letters that evening, none of which was ever sent.",
    "Prices rose slowly at first, then all at once.",
)
_LINKS = "".join(f'<li><a href="/{x}">{x}</a></li>' for x in ("news", "sport", "travel", "about", "contact"))


def _text(n: int, tag: str = "p") -> str:
    return "".join(f"<{tag}>{_SENTENCES[k % 5]} {_SENTENCES[(2 * k + 1) % 5]}</{tag}>" for k in range(n))


# Elements around main text, as sites name them.
_MAIN = (
    "<article data-main>", "<main data-main>", "<article class='post' data-main>", "<div class='article-body' data-main>",
    "<div id='content' data-main>", "<div class='entry-content' data-main>", "<div class='post-content' data-main>",
    "<section class='story' data-main>", "<div id='main-content' data-main>", "<div role='main' data-main>",
    "<div class='text' data-main>", "<div class='post' data-main>", "<div class='content' data-main>",
    "<div class='article' data-main>", "<div class='story-text' data-main>", "<div class='page-content body' data-main>",
    "<div data-main>", "<section data-main>",
)
# Parts of a page that are not its main text; {t} is replaced by sentences.
_REST = (
    "<nav><ul>{l}</ul></nav>", "<div class='menu'><ul>{l}</ul></div>", "<div id='nav'><ul>{l}</ul></div>",
    "<ul class='breadcrumbs'>{l}</ul>", "<header><h1>Daily Paper</h1></header>", "<div class='header'><h1>Daily Paper</h1></div>",
    "<footer>&copy; Daily Paper {t}</footer>", "<div class='footer'>{t}</div>", "<div id='copyright'>{t}</div>",
    "<aside><h3>More</h3>{t}</aside>", "<div class='sidebar'><h2>More</h2>{t}<ul>{l}</ul></div>", "<div class='widget'>{t}</div>",
    "<div class='ad'>{t}</div>", "<div class='advert'>{t}</div>", "<div class='advertisement'>{t}</div>",
    "<div class='ads banner'>{t}</div>", "<div class='sponsored'>{t}</div>", "<div class='promo'>{t}</div>",
    "<div class='cookie-notice'>{t}</div>", "<div class='cookie banner'>{t}</div>", "<div class='notice'>{t}</div>",
    "<div id='consent'>{t}</div>", "<div class='popup modal'>{t}</div>", "<div class='newsletter'>{t}</div>",
    "<div class='subscribe'>{t}</div>", "<form><p>Write to us</p><label>Name</label></form>",
    "<div class='search'><form>Search</form></div>", "<div class='login'>{t}</div>",
    "<div class='related'><h2>Read next</h2><ul>{l}</ul></div>", "<div class='recommended'>{t}</div>",
    "<div class='share social'><ul>{l}</ul></div>", "<div class='tags'><ul>{l}</ul></div>",
    "<section class='comments'><h3>Comments</h3>{t}</section>", "<div id='comments'><h2>What readers say</h2><blockquote>{t}</blockquote>{t}</div>",
    "<ol class='comment-list'><li class='comment'>{t}</li><li class='comment'>{t}</li></ol>",
    "<div class='comment'><blockquote>{t}</blockquote>{t}</div>", "<div class='disqus thread'>{t}</div>", "<div class='replies'>{t}</div>",
    "<div class='disclaimer'>{t}</div>", "<div class='alert'>{t}</div>", "<div class='pagination'><ul>{l}</ul></div>",
    "<div role='navigation'><ul>{l}</ul></div>", "<div role='banner'>{t}</div>", "<div role='contentinfo'>{t}</div>",
    "<div role='complementary'>{t}</div>", "<div role='dialog'>{t}</div>", "<div class='legal'>{t}</div>",
)


def labelled_pages() -> list[str]:
    """Every kind of main element with every third other part before, inside or after it."""
    pages = []
    for k, opening in enumerate(_MAIN):
        closing = f"</{opening[1:].split()[0]}>"
        for shift in range(3):
            others = [
                x.format(t=_text(1 + (i + k) % 3), l=_LINKS).replace(">", " data-rest>", 1)
                for i, x in enumerate(_REST)
                if (i + k) % 3 == shift
            ]
            third = len(others) // 3
            inner = _text(2 + k)
            if k % 2:
                inner = f"<h1>{_SENTENCES[k % 5]}</h1>{inner}<h2>Later</h2><ul>{_text(2, 'li')}</ul>"
            else:
                table = f"<table><tr>{_text(2, 'th')}</tr><tr>{_text(2, 'td')}</tr></table>"
                inner = f"{inner}{table}<pre>{_SENTENCES[0]}</pre>"
            if shift:
                inner += f"<blockquote>{_text(1)}</blockquote><div>{_text(1)}</div>"
            before, inside, after = others[:third], others[third : third + 6], others[third + 6 :]
            page = f"{''.join(before)}{opening}{inner}{''.join(inside)}{_text(1)}{closing}{''.join(after)}"
            pages.append(f"<html><body>{page}</body></html>" if shift else f"<body><div class='wrap'>{page}</div>")
            if k % 2 == 0:  # main text straight in the body
                pages.append(f"<html><body data-main>{''.join(before)}{inner}{''.join(after)}</body></html>")
    return pages
