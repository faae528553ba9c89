"""Labelled page layouts that the main-text model is trained on.

The pages are made up.  `{t}` is a paragraph, `{s}` a short phrase and `{l}` a
list of links; the mark `*` before a tag name says that the element belongs to
the article, and `!` inside such an element that it does not.
"""

import random

LAYOUTS = [
    "<header><h1>{s}</h1><nav>{l}</nav></header><main><*article><h1>{s}</h1><p>{t}</p><p>{t}</p><p>{t}</p></article></main><footer><p>{s}</p></footer>",
    "<nav>{l}</nav><div class='ad'>{t}</div><*article><h1>{s}</h1><p>{t}</p><p>{s}</p><ul><li>{s}</li><li>{s}</li></ul></article><footer>{s}</footer>",
    "<nav>{l}</nav><div class='ad'>{s}</div><*article><h1>{s}</h1><p>{s}</p></article><footer>{s}</footer>",
    "<div id='header'><div class='logo'>{s}</div><div class='menu'>{l}</div></div><*div class='content'><h2>{s}</h2><p>{t}</p><p>{t}</p></div><div class='sidebar'><h3>{s}</h3><p>{t}</p>{l}</div><div id='footer'><p>{s}</p>{l}</div>",
    "<div class='cookie-notice'><p>{t}</p><button>{s}</button></div><div class='wrapper'><*div class='post'><h1>{s}</h1><p>{t}</p><blockquote><p>{t}</p></blockquote><p>{s}</p></div><section class='comments'><h3>{s}</h3><div class='comment'><p>{t}</p></div><div class='comment'><p>{t}</p></div></section></div>",
    "<header>{l}</header><*article><h1>{s}</h1><p>{t}</p><!aside><p>{t}</p></aside><p>{t}</p><!div class='advert'>{t}</div><p>{t}</p><!form><p>{s}</p><label>{s}</label></form></article><aside>{l}</aside>",
    "<div class='page'><div class='topbar'>{l}</div><div class='main'><*div class='entry-content'>{t}<p>{t}</p><h3>{s}</h3><p>{t}</p></div><div class='related'>{l}</div></div><div class='widget'><p>{t}</p></div></div>",
    "<main><*section><h1>{s}</h1><p>{t}</p><table><tr><td>{s}</td><td>{s}</td></tr></table><p>{t}</p></section><section id='comments'><ol><li><p>{t}</p></li><li><p>{s}</p></li></ol></section></main><footer>{l}<p>{t}</p></footer>",
    "<div>{l}</div><*div><h1>{s}</h1><p>{t}</p><p>{t}</p><p>{s}</p></div><div>{l}</div><div class='newsletter'><form><p>{t}</p></form></div>",
    "<div role='banner'>{s}</div><div role='navigation'>{l}</div><*div role='main'><p>{t}</p><p>{t}</p><!div class='share'>{l}</div></div><div role='complementary'><p>{t}</p></div><div class='notice'>{t}</div><div role='contentinfo'>{s}</div>",
    "<*div id='story'><h1>{s}</h1>{t}<br>{t}<br>{t}</div><div class='sponsored'><p>{t}</p></div><div class='popup'><p>{t}</p></div>",
]
SYLLABLES = "ka lo mi ne ru sa to vi be da".split()


def training_pages(copies: int = 8, seed: int = 5) -> list[str]:
    """Each layout `copies` times with other words, the marks still in it."""
    draw = random.Random(seed)

    def phrase(least: int, most: int) -> str:
        return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(draw.randint(least, most)))

    def links() -> str:
        items = "".join(f"<li><a href='#'>{phrase(1, 3)}</a></li>" for _ in range(draw.randint(2, 7)))
        return f"<ul>{items}</ul>"

    def filled(layout: str) -> str:
        for mark, text in (("{t}", lambda: phrase(8, 60).capitalize() + "."), ("{s}", lambda: phrase(1, 9)), ("{l}", links)):
            while mark in layout:
                layout = layout.replace(mark, text(), 1)
        return f"<html><head><title>{phrase(2, 5)}</title></head><body>{layout}</body></html>"

    return [filled(layout) for layout in LAYOUTS for _ in range(copies)]
