"""Generate synthetic web pages in varied layouts, along with their expected article text."""

import random

from tests.llm.support import make_words

# Markup styles: semantic HTML5 tags, descriptive class names, or generated class names.
STYLES = ("tags", "names", "generated")

_TAGS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside"}
_TAGS |= {"post": "article", "main": "main", "comments": "section"}


def make_page(style: str, seed: int) -> tuple[str, list[str]]:
    """Return the HTML of a random page and the text blocks of its article."""
    rng = random.Random(f"{style}{seed}")

    def make_phrase(min_words: int, max_words: int) -> str:
        return " ".join(
            make_words(rng.random(), rng.randint(min_words, max_words))
        ).capitalize()

    def make_sentences(min_count: int, max_count: int) -> str:
        return " ".join(
            f"{make_phrase(6, 16)}." for _ in range(rng.randint(min_count, max_count))
        )

    def make_container(kind: str, *children: str) -> str:
        tag = _TAGS.get(kind, "div") if style == "tags" else "div"
        class_name = (
            f"c{random.Random(f'{kind}{seed}').randrange(999)}"
            if style == "generated"
            else kind
        )
        return f'<{tag} class="{class_name}">{"".join(children)}</{tag}>'

    def make_links(count: int, max_words: int) -> str:
        items = (
            f'<li><a href="/{n}">{make_phrase(1, max_words)}</a></li>'
            for n in range(count)
        )
        return f"<ul>{''.join(items)}</ul>"

    def maybe_include(fragment: str) -> str:
        return rng.choice([fragment, ""])

    def make_comment() -> str:
        return make_container(
            "comment",
            make_container("author", make_phrase(1, 2)),
            f"<p>{make_sentences(1, 3)}</p>",
        )

    blocks = [("h1", make_phrase(3, 9)), ("p", make_sentences(2, 6))]
    for _ in range(rng.randint(1, 8)):
        extra_tag = rng.choice(["h2", "li", "blockquote", *[None] * 6])
        blocks += [(extra_tag, make_phrase(2, 8))] * bool(extra_tag) + [
            ("p", make_sentences(1, 6))
        ]
    elements = [f"<{tag}>{text}</{tag}>" for tag, text in blocks]
    headline, *body = [
        f"<ul>{element}</ul>" if element.startswith("<li>") else element
        for element in elements
    ]
    advert = make_container(
        "advert", f'{make_phrase(3, 8)} <a href="/buy">{make_phrase(1, 3)}</a>'
    )
    body.insert(rng.randint(1, len(body)), maybe_include(advert))
    split_index = rng.randint(1, len(body) - 1)
    body = rng.choice(
        [
            body,
            body,
            [make_container("text", *body)],
            [
                make_container("text", *body[:split_index]),
                make_container("text", *body[split_index:]),
            ],
        ]
    )

    comments = make_container(
        "comments", *[make_comment() for _ in range(rng.randint(1, 12))]
    )
    form = f"<form><p>{make_sentences(1, 1)}</p><input name='mail'><button>Go</button></form>"
    sidebar = make_container(
        "sidebar",
        f"<h3>{make_phrase(1, 2)}</h3><p>{make_sentences(1, 2)}</p>",
        make_links(4, 7),
    )
    columns = [
        make_container(
            "main",
            make_container("post", headline, *body),
            maybe_include(comments),
            maybe_include(form),
        )
    ]
    columns.insert(rng.randrange(2), maybe_include(sidebar))
    sections = [
        maybe_include(
            make_container(
                "cookie-notice", f"<p>{make_sentences(1, 2)}</p><button>OK</button>"
            )
        ),
        make_container(
            "header", make_phrase(1, 3), make_container("menu", make_links(5, 2))
        ),
        make_container("columns", *columns),
        make_container("footer", f"<p>{make_sentences(1, 2)}</p>", make_links(3, 2)),
    ]
    return f"<html><body>{''.join(sections)}</body></html>", [
        text for _, text in blocks
    ]
