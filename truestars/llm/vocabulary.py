"""Load pieces and scores from a pretrained SentencePiece model. Does not train a tokenizer."""

import os
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Pieces indexed by id, with literal spaces. Control, unknown and byte pieces have empty text.

    `byte_ids` provides byte fallback for out-of-vocabulary characters. `ranked` is true if the
    scores are BPE merge ranks rather than unigram log probabilities.
    """

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    unknown_id: int
    byte_ids: tuple[int, ...] = ()
    ranked: bool = False
    leading_space: bool = True

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model file on the driver, defaulting to the one in `TOKENIZER_DIR`."""
        model_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        model = SentencePieceProcessor(model_proto=model_path.read_bytes())
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        texts = (
            "" if any(fn(i) for fn in special_checks) else model.id_to_piece(i)
            for i in ids
        )
        scores = tuple(model.get_score(i) for i in ids)
        return cls(
            pieces=tuple(text.replace(_SPACE_MARK, " ") for text in texts),
            scores=scores,
            unknown_id=model.unk_id(),
            byte_ids=tuple(sorted(filter(model.is_byte, ids), key=model.id_to_piece)),
            ranked=all(score.is_integer() for score in scores),
            leading_space=model.normalize("a").startswith(_SPACE_MARK),
        )

    @property
    def ids(self) -> dict[str, int]:
        """Mapping from piece text to id, excluding special pieces."""
        return {piece: i for i, piece in enumerate(self.pieces) if piece}

    def automaton(self) -> ahocorasick.Automaton:
        """Build an Aho-Corasick automaton over the pieces.

        Its `iter(text)` scans the text once, following the output links at each position to yield
        (position, id) for every piece that ends there.
        """
        automaton = ahocorasick.Automaton()
        for piece, piece_id in self.ids.items():
            automaton.add_word(piece, piece_id)
        automaton.make_automaton()
        return automaton

    def spell(self, character: str) -> list[int]:
        """Encode an out-of-vocabulary character as UTF-8 byte ids if available, else as unknown."""
        if not self.byte_ids:
            return [self.unknown_id]
        return [self.byte_ids[byte] for byte in character.encode()]
