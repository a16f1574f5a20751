"""Weight an HTML element's text using boilerplate hints in its markup."""

import re

# Ambiguous names get a small penalty (DOUBTED). Sidebars and forms get a large one (SET_APART), but
# may turn out to wrap the article; comments and ads are not part of it (FOREIGN). Semantic
# navigation, aside and footer elements get zero weight (FURNITURE).
FULL = 1.0
DOUBTED = 0.75
SET_APART = 0.1
FOREIGN = 0.05
FURNITURE = 0.0

_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
# Words in class names and ids that indicate non-article content.
_COMMENT_WORDS = frozenset("comment commentlist comments disqus".split())
_NON_CONTENT_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle adsense advert advertisement adverts consent gdpr promo sponsor "
    "sponsored".split()
)
_BOILERPLATE_WORDS = _NON_CONTENT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs copyright disclaimer footer login masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup respond sidebar signup subscribe toolbar "
    "topbar".split()
)
# These indicate boilerplate only on their own: "related", but not "related-work".
_AMBIGUOUS_WORDS = frozenset(
    "advertising aside cookie cookies header recommended related replies reply share sharing "
    "social widget".split()
)
# Class names that describe a state or a topic, such as "has-sidebar" or "tag-social".
_DESCRIPTIVE_NAME = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with)[-_]|comments-(?:closed|open)|content-sidebar-)\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NAMING_ATTRIBUTES = ("class", "id", "aria-label", "itemprop")

CONTENT_NAME = re.compile(r"article|entry|post|story")

# Labels that precede comment sections and ads.
COMMENTS_LABEL = re.compile(
    r"(?i)(?:(?:\d+|reader|user) )?comments(?: \(\d+\))?:?|\d+ (?:comment|repl(?:y|ies)|responses?)"
)
ADVERT_LABEL = re.compile(
    r"(?i)advertisement|sponsored(?: content)?|anzeige|publicidad|publicité"
)


def markup_weight(
    tag: str, attributes: dict[str, str], in_article: bool, is_content_header: bool
) -> float:
    """Return an element's content weight based on its tag, attributes and context."""
    if (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role", "").lower() in _BOILERPLATE_ROLES
    ):
        return FURNITURE
    if tag == "header":
        return DOUBTED if is_content_header else FURNITURE
    # A nested <article> is the standard HTML markup for a user comment.
    if tag == "form" or (tag == "article" and in_article):
        return SET_APART
    if tag in ("body", "html", "main"):
        return FULL
    weights = (
        _name_weight(attributes[key], spells_a_title=(tag, key) == ("section", "id"))
        for key in _NAMING_ATTRIBUTES
        if key in attributes
    )
    return min(weights, default=FULL)


def _name_weight(name: str, spells_a_title: bool) -> float:
    words = {
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", name))
    }
    if words.isdisjoint(_BOILERPLATE_WORDS) and words.isdisjoint(_AMBIGUOUS_WORDS):
        return FULL
    if spells_a_title:
        return FOREIGN if words <= _COMMENT_WORDS else DOUBTED
    if words & _NON_CONTENT_WORDS:
        return FOREIGN
    return (
        SET_APART
        if words & _BOILERPLATE_WORDS or words <= _AMBIGUOUS_WORDS
        else DOUBTED
    )
