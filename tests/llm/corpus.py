"""Small test corpora. All words and languages are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import DataFrame

from tests.builders import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni nu".split(),
    "ro": "ro re ra lo le la mo me ma".split(),
    "zh": "жи жа жу ши ша шу би ба бу".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  Two\tWORDS ",
    "no break here É\x00é 😀 \x1c\x85",
    "12 34 !? 56 78",
    "<s> ▁marked▁ </s> <0x41>",
    "x" * 30_000,
    "many words go by " * 15_000 + "until the very end",
]


def generate_prose(seed: int, num_words: int = 80, lang: str = "ka") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def generate_low_quality_text(seed: int, num_words: int = 80) -> str:
    words = generate_prose(seed, num_words).split()
    uppercased = [f"{word.upper()}!!" for word in words]
    with_symbols = [f"{word}$$$" for word in words]
    return " ".join((uppercased, with_symbols, words[1:2] * num_words)[seed % 3])


def create_documents_df(spark, rows) -> DataFrame:
    """Create documents from tuples or plain texts. Plain texts use their index as `doc_id`."""
    records = [
        row if isinstance(row, tuple) else (n, row, "ka", "web")
        for n, row in enumerate(rows)
    ]
    return create_df(spark, DOCUMENT_SCHEMA, records)


def brute_force_components(num_nodes: int, has_edge) -> list[int]:
    """Label each node with the smallest node in its connected component, by brute force."""
    components: dict[int, int] = {}
    for root in range(num_nodes):
        stack = [] if root in components else [root]
        components.setdefault(root, root)
        while stack:
            node = stack.pop()
            unvisited = [
                other
                for other in range(num_nodes)
                if other not in components and has_edge(node, other)
            ]
            components |= dict.fromkeys(unvisited, root)
            stack += unvisited
    return [components[node] for node in range(num_nodes)]


def build_reference_trie(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Build a prefix trie of (role, text) sequences by brute force, returning one row per node."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaf_counts, words_saved, rows = {}, {}, []
    for node, conv_ids in sorted(members.items(), key=lambda item: -len(item[0])):
        num_words = len(node[-1][1].encode().split()) if node else 0
        leaf_counts[node] = sum(leaf_counts[child] for child in children[node]) or 1
        words_saved[node] = (len(conv_ids) - 1) * num_words + sum(
            words_saved[child] for child in children[node]
        )
        terminal_ids = ",".join(
            str(i) for i in conv_ids if len(conversations[i]) == len(node)
        )
        parent = members[node[:-1]][0] if node else None
        counts = (
            len(conv_ids),
            len(children[node]),
            leaf_counts[node],
            words_saved[node],
        )
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent,
                *counts,
                sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return rows
