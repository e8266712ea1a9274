"""Training data for the block labeller, generated by weak supervision and data augmentation.

Labels come from pages whose semantic markup identifies the main text. Their text is also placed in synthetic layouts
with every kind of boilerplate, and some pages are copied with semantic markup removed. This trains the labeller to
handle pages with little or no semantic markup, using each block's words, links and neighbouring blocks.
"""

from collections.abc import Sequence
from random import Random
from string import ascii_lowercase

from colscope.llm.extraction.blocks import CONTAINERS, Block, TagPath
from colscope.llm.extraction.markup import BOILERPLATE, PLAIN_TAGS

LabelledPage = list[tuple[Block, bool]]

# Synthetic phrases typical of each boilerplate category.
STOCK_PHRASES = {
    "menu": (
        "Home",
        "About us",
        "Contact",
        "News",
        "Log in",
        "Next page",
        "Skip to content",
        "Home | Blog | Shop",
    ),
    "header": ("Welcome to our site", "Sign in or register", "Daily news and opinion"),
    "footer": (
        "© 2020 All rights reserved.",
        "Privacy policy · Terms of use",
        "Copyright 2019. Powered by our team",
    ),
    "sidebar": (
        "Related articles",
        "Most read",
        "You may also like",
        "Archives",
        "Popular posts",
    ),
    "notice": (
        "We use cookies to improve your experience on this site.",
        "Accept all cookies",
        "Enable JavaScript",
    ),
    "advert": (
        "Advertisement",
        "Sponsored",
        "Buy now and save 50%!",
        "Click here for a free trial",
    ),
    "form": ("Your email address", "Search this site", "Subscribe to our newsletter"),
    "control": ("Submit", "Share this article", "Follow us", "Sign up"),
    "comments": (
        "3 comments",
        "Great post, thanks for sharing!",
        "Leave a reply",
        "Posted by a reader 2 days ago",
    ),
    "hidden": ("Loading", "Close"),
}
LINK_LISTS = ("menu", "sidebar")


def label_from_markup(blocks: Sequence[Block]) -> LabelledPage | None:
    """Derive block labels from semantic markup, or return None if it identifies no main text.

    A block is main text if it is inside the page's most specific type of content container and outside any
    boilerplate. Headlines count even in the container's header, and a form wrapping the whole container is ignored.
    """
    for container in ("article", "main", "content"):
        labelled_page = [
            (block, container in block.path and _is_content_path(block.path))
            for block in blocks
        ]
        if any(is_main for _, is_main in labelled_page):
            return labelled_page
    return None


def _is_content_path(path: TagPath) -> bool:
    boilerplate_steps = path.difference(CONTAINERS, PLAIN_TAGS, ["form"])
    return (
        not boilerplate_steps
        or boilerplate_steps == {"inner header"}
        and "headline" in path
    )


def without_containers(lesson: LabelledPage) -> LabelledPage:
    """Remove content containers from the tag paths to simulate a page that only marks up its boilerplate."""

    def strip_containers(path: TagPath) -> TagPath:
        return frozenset(
            step.removeprefix("inner ") for step in path.difference(CONTAINERS)
        )

    return [
        (
            block._replace(
                path=(
                    block.path.intersection(PLAIN_TAGS)
                    if is_main
                    else strip_containers(block.path)
                )
            ),
            is_main,
        )
        for block, is_main in lesson
        if is_main
        or block.link_share
        or not block.path.issubset([*CONTAINERS, *PLAIN_TAGS])
    ]


def without_marks(lesson: LabelledPage) -> LabelledPage:
    """Reduce the tag paths to plain elements to simulate a page with no semantic markup."""
    return [
        (block._replace(path=block.path.intersection(PLAIN_TAGS) | {"division"}), label)
        for block, label in lesson
    ]


class LayoutGenerator:
    """Generates random page layouts from real article texts, if any, supplemented with synthetic text."""

    def __init__(self, texts: Sequence[str], rng: Random):
        self.random = rng
        self.texts = [
            *texts,
            *(self._made_up_text() for _ in range(max(len(texts) // 4, 200))),
        ]

    def lesson(self) -> LabelledPage:
        """Generate a labelled page: an article, boilerplate in and around it, and sometimes other text outside it."""
        choice = self.random.choice
        rand = self.random.random
        root = frozenset(choice([(), (), (), ("division",), ("division",), ("form",)]))
        outer = root.union(
            choice(
                [
                    (),
                    (),
                    ("main",),
                    ("content", "division"),
                    ("main", "content", "division"),
                ]
            )
        )
        inner = outer | {"article"} if outer == root or rand() < 0.5 else outer

        article = self._article(inner)
        for _ in range(choice([0, 0, 1, 2, 3])):
            position = self.random.randint(0, len(article))
            article[position:position] = self._furniture(inner)
        sides = [
            [
                self._around(choice([root, outer]), inner)
                for _ in range(choice(range(4)))
            ]
            for _ in range(2)
        ]
        before, after = (
            [block for section in side for block in section] for side in sides
        )
        return label_from_markup([*before, *article, *after])

    def _article(self, path: TagPath) -> list[Block]:
        choice, blocks = self.random.choice, []
        if self.random.random() < 0.8:
            header = choice([(), (), ("inner header",)])
            blocks.append(
                Block(
                    self._text(12),
                    path.union(header, ["headline"]),
                    choice([0, 0, 0, 0, 1]),
                )
            )
        default_steps = choice(
            [("paragraph",)] * 4 + [("division",), ("division", "paragraph"), ()]
        )
        for _ in range(choice([1, 1, 2, 3, 4, 6, 9, 14, 24])):
            steps = (
                default_steps
                if self.random.random() < 0.75
                else [choice(list(PLAIN_TAGS))]
            )
            text = self._text(choice([1, 3, 8, 30, 1000, 1000, 1000]))
            if self.random.random() < 0.05:
                text = choice(STOCK_PHRASES[choice(BOILERPLATE)])
            blocks.append(
                Block(
                    text,
                    path.union(steps),
                    choice([0] * 12 + [0.05, 0.1, 0.3, self.random.random()]),
                )
            )
        return blocks

    def _around(self, path: TagPath, article_path: TagPath) -> list[Block]:
        if path != article_path and self.random.random() < 0.15:
            return [
                Block(
                    self._text(self.random.choice([3, 12, 40])),
                    path | {self._plain_step()},
                    0,
                )
            ]
        return self._furniture(path)

    def _furniture(self, path: TagPath) -> list[Block]:
        choice = self.random.choice
        kind = self.random.choice([*BOILERPLATE, "menu"])
        path |= {
            kind if path.isdisjoint(CONTAINERS) else f"inner {kind}",
            *choice([(), ("division",)]),
        }
        if kind != "form" and self.random.random() < 0.2:
            path |= {choice(["article", "content", choice(BOILERPLATE)])}
        blocks = []
        link_steps = choice([(), ("item",), ("item",), (self._plain_step(),)])
        for _ in range(choice([2, 3, 6] if kind in LINK_LISTS else [1, 1, 2, 3])):
            is_link = self.random.random() < (0.85 if kind in LINK_LISTS else 0.15)
            text = choice(
                [
                    choice(STOCK_PHRASES[kind]),
                    self._text(choice([1, 1, 2, 6] if is_link else [6, 15, 1000])),
                ]
            )
            steps = link_steps if is_link else choice([(), (self._plain_step(),)])
            blocks.append(Block(text, path.union(steps), float(is_link)))
        return blocks

    def _plain_step(self) -> str:
        return self.random.choice(
            [*PLAIN_TAGS, "paragraph", "paragraph", "division", "item"]
        )

    def _text(self, max_words: int) -> str:
        return " ".join(
            self.random.choice(self.texts).split(" ", max_words)[:max_words]
        )

    def _made_up_text(self) -> str:
        sizes = self.random.choices(
            range(1, 10), k=self.random.choice([4, 10, 20, 40, 120])
        )
        return (
            " ".join(
                "".join(self.random.choices(ascii_lowercase, k=size)) for size in sizes
            ).capitalize()
            + "."
        )


def augment_pages(
    pages: Sequence[LabelledPage], num_layouts: int, seed: int
) -> list[LabelledPage]:
    """Return the input pages, ``num_layouts`` synthetic pages, and reduced-markup copies of a subset of both."""
    generator = LayoutGenerator(
        [block.text for page in pages for block, is_main in page if is_main],
        Random(seed),
    )
    all_pages = [*pages, *(generator.lesson() for _ in range(num_layouts))]
    return [
        *all_pages,
        *map(without_containers, all_pages[::3]),
        *map(without_marks, all_pages[1::4]),
    ]
