"""Generate training pages for the block labeller without manual annotation.

Main-text labels are derived from the markup of pages that tag their article. Since a crawl may contain few distinct
layouts, each article is also augmented with synthetic layouts whose boilerplate is filled with text from other pages.
"""

from random import Random

from viewmill.llm.html_blocks import Block

LabelledPage = list[tuple[Block, bool]]

# Common selectors for each page region: tag names, or dot-prefixed words from class names, ids and roles.
ARTICLE_SELECTORS = (
    "article",
    "main",
    ".article",
    ".main",
    ".content",
    ".post",
    ".entry",
    ".story",
)
NAVIGATION_SELECTORS = (
    "nav",
    "menu",
    ".nav",
    ".navbar",
    ".navigation",
    ".menu",
    ".breadcrumb",
    ".breadcrumbs",
    ".pagination",
)
FOOTER_SIDEBAR_SELECTORS = (
    "footer",
    "aside",
    ".footer",
    ".contentinfo",
    ".copyright",
    ".masthead",
    ".sidebar",
    ".complementary",
)
NOTICE_SELECTORS = (
    "dialog",
    ".cookie",
    ".cookies",
    ".consent",
    ".notice",
    ".banner",
    ".alert",
    ".modal",
    ".popup",
)
AD_SELECTORS = (
    ".ad",
    ".ads",
    ".advert",
    ".advertisement",
    ".sponsor",
    ".sponsored",
    ".promo",
)
WIDGET_SELECTORS = (".related", ".recommended", ".widget", ".share", ".social")
FORM_SELECTORS = (
    "form",
    "button",
    "label",
    ".newsletter",
    ".subscribe",
    ".signup",
    ".login",
    ".search",
)
COMMENT_SELECTORS = (
    ".comment",
    ".comments",
    ".reply",
    ".replies",
    ".discussion",
    ".responses",
)
BOILERPLATE_SELECTORS = (
    *NAVIGATION_SELECTORS,
    *FOOTER_SIDEBAR_SELECTORS,
    *NOTICE_SELECTORS,
    *AD_SELECTORS,
    *WIDGET_SELECTORS,
    *FORM_SELECTORS,
    *COMMENT_SELECTORS,
)
HEADER_SELECTORS = ("header", ".header")
NEUTRAL_SELECTORS = (
    "div",
    "section",
    "table",
    "tr",
    "ul",
    "ol",
    "figure",
    ".container",
    ".wrapper",
    ".row",
    ".page",
    ".text",
)
LEAF_TAGS = (
    "p",
    "h1",
    "h2",
    "h3",
    "h4",
    "li",
    "blockquote",
    "pre",
    "td",
    "th",
    "dd",
    "dt",
    "figcaption",
    "div",
)


def label_by_markup(blocks: list[Block]) -> LabelledPage:
    """Label each block as main text or boilerplate. Return an empty list if the markup identifies no main text."""
    container = (
        "article" if any("article" in block.path for block in blocks) else "main"
    )
    labelled = [
        (
            block,
            container in block.path and block.path.isdisjoint(BOILERPLATE_SELECTORS),
        )
        for block in blocks
    ]
    return labelled if any(is_main for _, is_main in labelled) else []


def augment_layout(
    page: LabelledPage, filler_texts: list[str], rng: Random
) -> LabelledPage:
    """Place an excerpt of the page's article in a random layout, with synthetic boilerplate around and inside it."""

    def sample_wrappers() -> frozenset[str]:
        random_classes = (f".{rng.getrandbits(16)}" for _ in range(rng.randrange(3)))
        return frozenset(
            [*rng.sample(NEUTRAL_SELECTORS, rng.randrange(3)), *random_classes]
        )

    def make_block(
        text: str, path: frozenset[str], tag: str, link_density: float
    ) -> Block:
        if tag.startswith("h") or link_density > 0.5 or rng.random() < 0.15:
            text = " ".join(text.split()[: rng.randint(1, 9)])
        return Block(text, tag, path | {tag}, link_density)

    def sample_leaf_tag() -> str:
        return rng.choice(("p", rng.choice(LEAF_TAGS)))

    def make_boilerplate(
        parent_path: frozenset[str], selectors: tuple[str, ...]
    ) -> LabelledPage:
        # Without an identifying selector, boilerplate can only be recognised as a list of links.
        has_selector = rng.random() < 0.85
        path = (
            parent_path
            | sample_wrappers()
            | ({rng.choice(selectors)} if has_selector else set())
        )
        if (
            not path.isdisjoint(
                (*COMMENT_SELECTORS, *WIDGET_SELECTORS, *FOOTER_SIDEBAR_SELECTORS)
            )
            and rng.random() < 0.3
        ):
            path |= {
                rng.choice(ARTICLE_SELECTORS),
                rng.choice((*HEADER_SELECTORS, "div", "div")),
            }
        link_density = (
            0.0 if has_selector and rng.random() < 0.75 else rng.uniform(0.7, 1)
        )
        num_blocks = rng.randint(1, 3) if has_selector else rng.randint(3, 7)
        return [
            (
                make_block(
                    rng.choice(filler_texts), path, sample_leaf_tag(), link_density
                ),
                False,
            )
            for _ in range(num_blocks)
        ]

    def make_outer_boilerplate() -> LabelledPage:
        selectors = (*BOILERPLATE_SELECTORS, *HEADER_SELECTORS, *HEADER_SELECTORS)
        return [
            item
            for _ in range(rng.randrange(4))
            for item in make_boilerplate(outer_path, selectors)
        ]

    outer_path = sample_wrappers()
    article_path = (
        outer_path
        | sample_wrappers()
        | set(rng.sample(ARTICLE_SELECTORS, rng.choice((0, 1, 1, 2, 3))))
    )
    main_texts = [block.text for block, is_main in page if is_main]
    start = rng.randrange(len(main_texts))
    has_header = not article_path.isdisjoint(ARTICLE_SELECTORS) and rng.random() < 0.3
    title = make_block(
        main_texts[0],
        article_path | {rng.choice(HEADER_SELECTORS)} if has_header else article_path,
        "h1",
        0.0,
    )
    article = [(title, True)] if rng.random() < 0.8 else []
    for text in main_texts[start : start + rng.randint(1, 16)]:
        article.append(
            (
                make_block(
                    text,
                    article_path,
                    sample_leaf_tag(),
                    rng.choice((0, 0, rng.uniform(0, 0.5))),
                ),
                True,
            )
        )
        if rng.random() < 0.2:
            article += make_boilerplate(article_path, BOILERPLATE_SELECTORS)
    return make_outer_boilerplate() + article + make_outer_boilerplate()
