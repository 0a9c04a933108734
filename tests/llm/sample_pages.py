"""Hand-written synthetic HTML pages and their expected main text."""

from tests.llm.support import prose

TITLE, FIRST, SECOND, JUNK, LONG_JUNK = (
    prose(seed, n_words) for seed, n_words in enumerate([5, 70, 40, 9, 300])
)
LEAD = prose(5, 120)
LONG = prose(6, 300)
OTHER = prose(7, 300)
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
STORY = f"<h1>{TITLE}</h1>{BODY}"
MENU = "<ul>" + "<li><a href='/x?a>b'>Section name</a>" * 6 + "</ul>"
FOOTER_TEXT = "Copyright 2024 Example Press. All rights reserved. We use cookies to give you the best experience."

# Layouts whose expected main text is exactly the text of STORY.
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article>{STORY}</article></main><aside>{LONG_JUNK}",
    "named": f"<div id=cookieNotice>{JUNK}</div><div class=post>{STORY}</div><div id=comments><p>{LONG_JUNK}</div>",
    "anonymous": f"<div>{MENU}</div><div><div>{JUNK}</div></div><div>{STORY}</div><div>{MENU}<div>{JUNK}</div></div>",
    "table": f"<table><tr><td>{MENU}<td>{TITLE}<br>{FIRST}<br><br>{SECOND}<tr><td>{MENU}{JUNK}</table>",
    "interrupted": (
        f"<article><header><h1>{TITLE}</h1></header><div class='share'>{MENU}</div><p>{FIRST}"
        f"<div class='ad'>{JUNK}</div><script>s='</p><p>no'</script><!-- <p>no</p> --><p hidden>{JUNK}"
        f"<form><label>{JUNK}</label><input></form><p>{SECOND}</p><footer>{JUNK}</footer></article>"
    ),
    "replies": f"<article>{STORY}</article><section><article><p>{LONG_JUNK}</p></article></section>",
    "comments inside": f"<article>{STORY}<section id=comments><h2>3 replies</h2><p>{LONG_JUNK}</p></section></article>",
    "unnamed neighbours": f"<div><p>{OTHER}</p></div><article>{STORY}</article><div><p>{LONG_JUNK}</p></div>",
    "in parts": f"<div class=part><h1>{TITLE}</h1><p>{FIRST}</p></div><div class=part><p>{SECOND}</p></div>",
    "teaser": f"<div>{STORY}</div>{MENU}<article>{JUNK}</article>",
    "wrapped": f"<body class='sidebar'><form><div class='page sidebar-left'>{STORY}<nav>{JUNK}</nav></div></form>",
    "cut off": f'<title>{JUNK}</title><NAV>{MENU}</NAV></span><ARTICLE>{STORY}<p class="x',
    "sidebar wrapper": (
        f"<div class='content-sidebar-wrap'><main><article>{STORY}</article></main></div>"
        f"<div class=comments><p>{LONG_JUNK}</p></div>"
    ),
    "form wrapper": f"<form><article>{STORY}</article></form><footer>{LONG_JUNK}</footer>",
    "open for comments": f"{MENU}<article class='post comments-open'>{STORY}</article>",
    "unclosed menu": f"<nav>{MENU}<article>{STORY}</article><footer>{JUNK}</footer>",
    "headline outside": f"<nav>{MENU}</nav><h1>{TITLE}</h1><article><p>{FIRST}<p>{SECOND}</article><p>{JUNK}",
    "blog": (
        f"<title>{TITLE}</title><header id=masthead><p class=site-description>{JUNK}</p><nav>{MENU}</nav></header>"
        "<div id=content><main><article class='post hentry category-social tag-cookies'><header class=entry-header>"
        f"<h1>{TITLE}</h1></header><div class=entry-content>{BODY}<div class=sd-sharing><h3>Share</h3>{MENU}</div>"
        "</div><footer>Posted in <a href=x>news</a></footer></article><div id=comments><ol><li class=comment>"
        f"<article><p>{LONG_JUNK}</p></article></ol></div></main><aside><p>{OTHER}</p></aside></div>"
    ),
    "site name as h1": (
        f"<div id=header><h1>Site</h1>{MENU}</div><div id=content><h2>{TITLE}</h2>{BODY}</div>"
        f"<div id=sidebar><p>{LEAD}</p></div><div id=footer><p>{JUNK}</p></div><title>{TITLE} | Site</title>"
    ),
    "teaser first": f"<aside><article><h2>{JUNK}</h2><p>{LEAD}</article></aside><article><h2>{TITLE}</h2>{BODY}",
    "page builder": f"<main><div class=widget><h1>{TITLE}</h1></div><div class=widget-container>{BODY}</div></main>",
    "body with a sidebar": f"<h1>{TITLE}</h1><div class='content has-sidebar'>{BODY}</div><div class=sidebar>{JUNK}",
    "body with adverts": f"<article><h1>{TITLE}</h1><div class='entry-content js-share with-ads'>{BODY}</div>",
    "advert between": f"<div id=main><h1>{TITLE}</h1><p>{FIRST}</p><div class=ad-slot>{LEAD}</div><p>{SECOND}</p>",
    "nested article": f"<article><h1>{TITLE}</h1><article>{BODY}</article></article>",
    "linked headline": f"<nav>{MENU}</nav><article><h1><a href=x>{TITLE}</a></h1>{BODY}</article>",
    "roles": f"<div role=banner>{JUNK}</div><div>{STORY}</div><div role=complementary><p>{LONG_JUNK}</p></div>",
    "small print": f"{MENU}<div>{STORY}</div><p>{FOOTER_TEXT}</p>",
    "small print in a box": f"<div>{STORY}</div><div><p>{FOOTER_TEXT}</p></div>",
    "small print in the flow": f"{MENU}{STORY}<p>{FOOTER_TEXT}</p>",
}

_LINKS = "See <a href=a>the first report</a>, <a href=b>the second</a> and <a href=c>the third</a>."
_TOPICS = {"discussion": LEAD, "related-work": LONG, "binary-search": OTHER}
_CHAPTERS = {
    "History": LEAD,
    "Advertising": LONG,
    "Cookies": OTHER,
    "Navigation": prose(8, 50),
}
_OUTLINE = "".join(
    f"<section id={name.lower()}><h2>{name}</h2><p>{text}</section>"
    for name, text in _CHAPTERS.items()
)
_OUTLINE_LINES = [line for chapter in _CHAPTERS.items() for line in chapter]
# Markup that can follow STORY in an article, paired with the additional lines expected in the output.
CONTINUATIONS = {
    "links": (f"<p>{_LINKS}</p>", ["See the first report, the second and the third."]),
    "topics": (
        "".join(
            f"<section id={name}><p>{text}</p></section>"
            for name, text in _TOPICS.items()
        ),
        [*_TOPICS.values()],
    ),
    "headed topics": (
        "".join(
            f"<section id={name}><h2>{name}</h2><p>{text}</p></section>"
            for name, text in _TOPICS.items()
        ),
        [line for topic in _TOPICS.items() for line in topic],
    ),
    "chapters": (_OUTLINE, _OUTLINE_LINES),
    "chapters and comments": (
        f"{_OUTLINE}<section id=comments><h2>Comments</h2><p>{LONG_JUNK}</section>",
        _OUTLINE_LINES,
    ),
    "headed advert": (
        f"<section id=advertising><h2>Advertising</h2><p>{LEAD}</p></section>",
        [],
    ),
    "steps": (
        f"<div><div><b>Step one</b><p>{LONG}</p></div><div><b>Step two</b><p>{OTHER}</p></div></div>",
        ["Step one", LONG, "Step two", OTHER],
    ),
    "code": (
        "<pre><code>x = 1 <span class=hljs-comment># one</span></code></pre>",
        ["x = 1 # one"],
    ),
    "only a code comment": (
        "<pre><code><span class=hljs-comment># all</span></code></pre>",
        ["# all"],
    ),
    "section header": (
        f"<section><header><h2>Later</h2></header><p>{LEAD}</p></section>",
        ["Later", LEAD],
    ),
    "discussion": (
        f"<section class=discussion><h2>Discussion</h2><p>{LONG}</p></section>",
        ["Discussion", LONG],
    ),
    "closing note": (f"{MENU}<div><p>{LONG}</p></div>", [LONG]),
}

SECTIONS = [
    (prose(10 + n, 3), prose(20 + n, n_words))
    for n, n_words in enumerate([300, 40, 300, 150, 300, 60])
]
# HTML templates for a long article's introduction and each subsequent section.
SECTION_MARKUP = {
    "no class": ("<section>{}</section>", "<section><h2>{}</h2><p>{}</p></section>"),
    "different classes": (
        "<div class=intro>{}</div>",
        "<div class=part{n}><h2>{}</h2><p>{}</p></div>",
    ),
    "no headings": (
        "<div class=intro>{}</div>",
        "<div class=body><p>{}</p><p>{}</p></div>",
    ),
    "bold headings": ("<div>{}</div>", "<div><b>{}</b><p>{}</p></div>"),
    "nested": (
        "<div><div>{}</div></div>",
        "<div><div><h2>{}</h2><p>{}</p></div></div>",
    ),
    "bare text": ("<div>{}</div>", "<h2>{}</h2>{}"),
    "table of contents": (f"<div>{{}}{MENU}</div>", "<div><h2>{}</h2><p>{}</p></div>"),
    "named opening": (
        "<div class=post-intro>{}</div>",
        "<div><h2>{}</h2><p>{}</p></div>",
    ),
    "named sections": (
        "<div class=intro>{}</div>",
        "<div class=content><h2>{}</h2><p>{}</p></div>",
    ),
}


def _build_pages() -> dict[str, tuple[str, list[str]]]:
    story = [TITLE, FIRST, SECOND]
    pages = {name: (page, story) for name, page in LAYOUTS.items()}
    for name, (markup, lines) in CONTINUATIONS.items():
        pages[f"{name} at the end"] = (
            f"{MENU}<article>{STORY}{markup}</article><div>{JUNK}</div>",
            story + lines,
        )
        pages[f"{name} in the middle"] = (
            f"<article>{STORY}{markup}<p>{JUNK}</p></article>",
            [*story, *lines, JUNK],
        )
    for name in ("steps", "closing note"):
        markup, lines = CONTINUATIONS[name]
        pages[f"{name} unmarked"] = (
            f"<div><h1>{TITLE}</h1><p>{LEAD}</p></div>{markup}",
            [TITLE, LEAD, *lines],
        )
    for name, (intro, section) in SECTION_MARKUP.items():
        article = intro.format(STORY) + "".join(
            section.format(*texts, n=n) for n, texts in enumerate(SECTIONS)
        )
        for wrapper in (
            "<main>{}</main>",
            "<div id=content>{}</div>",
            "<div>{}</div>",
            "{}",
        ):
            page = f"<div>{MENU}</div>{wrapper.format(article)}<div>{MENU}<div>{JUNK}</div></div>"
            pages[f"{name} in {wrapper}"] = page, story + [
                text for texts in SECTIONS for text in texts
            ]
    for tag in ("article", "main", "div"):
        two_headings = f"<h1>Tea</h1>{BODY}<h1>{TITLE}</h1><p>{LONG}</p>"
        pages[f"short headline in {tag}"] = f"{MENU}<{tag}>{two_headings}</{tag}>", [
            "Tea",
            FIRST,
            SECOND,
            TITLE,
            LONG,
        ]
        pages[f"chapters in {tag}"] = (
            f"{MENU}<{tag}>{STORY}{_OUTLINE}</{tag}><footer>{JUNK}",
            story + _OUTLINE_LINES,
        )
    pages["short teaser first"] = (
        f"<aside><article><h1>Tea</h1><p>{JUNK}</article></aside><article>{STORY}",
        story,
    )
    pages["short lead"] = f"<article><h1>Tea</h1><p>{JUNK}</p>{STORY}</article>", [
        "Tea",
        JUNK,
        *story,
    ]
    pages["site name and tagline"] = (
        f"<div><h1>Site</h1><p>{JUNK}</p>{MENU}</div><div>{STORY}</div>",
        story,
    )
    table = "<section><h2>Sizes</h2><table><tr><td>S<td>M</table></section>"
    pages["main to its last cell"] = (
        f"<p>{LONG_JUNK}</p><main><section>{STORY}</section>{table}</main><p>{LONG_JUNK}</p>",
        [*story, "Sizes", "S", "M"],
    )
    pages["long contents"] = (
        f"<div>{STORY}</div>{MENU * 4}" + f"<div><p>{LONG}</p></div>" * 3,
        story + [LONG] * 3,
    )
    pages["no headline"] = (
        f"<article class='post comments-open'><p>{FIRST}</p></article><p>{JUNK}",
        [FIRST],
    )
    pages["one word"] = (
        f"<div class=ad>{LONG_JUNK}</div><article><h1>Yes</h1></article><footer>{OTHER}",
        ["Yes"],
    )
    pages["licence in the text"] = f"<article>{STORY}<p>{FOOTER_TEXT}</p></article>", [
        *story,
        FOOTER_TEXT,
    ]
    return pages


PAGES = _build_pages()
