"""Helpers for loading and inspecting the tokenizers library's ``tokenizer.json`` files."""

import json
from dataclasses import dataclass
from pathlib import Path
from typing import Any


def byte_level_alphabet() -> str:
    """Return the byte-to-character map: visible bytes are unchanged, others start at U+0100."""
    substitute_code_points = iter(range(256, 512))
    visible_mask = (chr(byte).isprintable() and byte != ord(" ") for byte in range(256))
    return "".join(
        chr(byte if is_visible else next(substitute_code_points))
        for byte, is_visible in enumerate(visible_mask)
    )


@dataclass(frozen=True)
class TokenizerFile:
    """A parsed ``tokenizer.json``. Only the driver reads the file; executors get a broadcast."""

    definition: dict[str, Any]

    @classmethod
    def load(cls, path: str) -> "TokenizerFile":
        return cls(json.loads(Path(path).read_bytes()))

    @property
    def added_pattern(self) -> str | None:
        """An RE2 pattern matching the added tokens, longest first, or None if there are none."""
        added_tokens = [
            token["content"] for token in self.definition.get("added_tokens", ())
        ]
        escaped = (
            "".join(f"\\x{{{ord(character):x}}}" for character in token)
            for token in sorted(added_tokens, key=len, reverse=True)
        )
        return "|".join(escaped) or None

    @property
    def is_plain_byte_bpe(self) -> bool:
        """Whether the tokenizer applies BPE to the unmodified bytes of ``pretokenize`` pieces."""
        model = self.definition["model"]
        pre_tokenizer = self.definition.get("pre_tokenizer") or {}
        unsupported_options = [
            self.definition.get("normalizer"),
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            ),
            model.get("ignore_merges"),
            *(
                token.get(option)
                for token in self.definition.get("added_tokens", ())
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        return (
            "merges" in model
            and pre_tokenizer.get("type") == "ByteLevel"
            and not any(unsupported_options)
        )
