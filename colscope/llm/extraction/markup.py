"""Lookup tables for classifying HTML elements by tag and class name."""

# Elements whose content is not parsed as markup, and elements whose content browsers do not render as text.
RAW_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noembed",
    "noframes",
)
NON_RENDERED_TAGS = frozenset("template svg canvas object audio video datalist".split())
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Block-level elements. All others, including unknown elements, are treated as inline.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav ol option p pre
    search section select summary table tbody td tfoot th thead tr ul""".split()
)
# Maps a start tag to the open elements it implicitly closes and the ancestors that limit the search scope.
IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
# Start tags that implicitly close an open paragraph.
PARAGRAPH_CLOSING_TAGS = BLOCK_TAGS - {"button", "label", "option", "select"}

# Boilerplate categories and the tags that identify them.
BOILERPLATE_TAGS = {
    "menu": "nav menu",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "notice": "dialog",
    "form": "form search",
    "control": "button label select fieldset",
}
# Boilerplate categories and the class, id or role keywords that identify them.
BOILERPLATE_WORDS = {
    "menu": "nav navbar navigation menu menubar topnav breadcrumb breadcrumbs pagination pager toolbar skip tags",
    "header": "header masthead topbar logo hdr",
    "footer": "footer contentinfo copyright colophon legal foot ftr",
    "sidebar": "sidebar side aside complementary widget rail related recommended popular trending",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog overlay paywall disclaimer",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle banner promo sponsor sponsored",
    "control": "newsletter subscribe signup login search share sharing social",
    "comments": "comment comments commentlist reply replies respond discussion disqus",
    "hidden": "hidden",
}
BOILERPLATE = tuple(dict.fromkeys([*BOILERPLATE_TAGS, *BOILERPLATE_WORDS]))
# Class, id or role keywords that identify the main text.
CONTENT_WORDS = "article articlebody content entry main post story".split()
# Classes with these words, such as "has-sidebar" or "tag-legal", do not describe the element's role and are ignored.
MODIFIER_WORDS = frozenset("has with no without tag category".split())

# Other tags that the labeller distinguishes, keyed by feature name.
PLAIN_TAGS = {
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "item": "li dd dt",
    "cell": "td th caption",
    "quote": "blockquote pre",
    "figure": "figure",
    "division": "div section",
}
