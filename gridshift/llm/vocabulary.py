"""Load a byte-level BPE tokenizer file into lookup tables for encoding and decoding."""

import json
import os
import unicodedata
from collections.abc import Callable
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from gridshift.llm.batches import to_list_array

NO_MERGE = 2**30

# The byte-level pre-tokenizer's word-splitting pattern, used unless the tokenizer file disables it.
_BYTE_LEVEL_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A parsed ``tokenizers`` JSON file, loaded on the driver and serialized with the tasks."""

    def __init__(self, path: str | Path):
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        model = config["model"]
        _require_supported(model["type"] == "BPE", model["type"])
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
            _require_supported(not model.get(option), option)
        ids = model["vocab"]
        byte_chars = _bytes_to_unicode()
        suffix = model.get("end_of_word_suffix") or ""

        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.splitter = PreTokenizer(
            config, Tokenizer.from_str(content), self.special_ids
        )
        self.speller = TokenDecoder(ids | self.special_ids, config["decoder"])
        self.byte_ids = np.array([ids[char] for char in byte_chars])
        self.final_byte_ids = np.array([ids[char + suffix] for char in byte_chars])

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merged_ids = np.array(
            [ids[left + right] for left, right in merges], np.int64
        )
        pairs = np.array(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        )
        self._ranks = np.append(np.argsort(pairs), NO_MERGE)
        self._pairs = np.append(np.sort(pairs), np.iinfo(np.int64).max)

        # Two bytes can be adjacent within a token only if a merge joins them.
        char_to_byte = {char: byte for byte, char in enumerate(byte_chars)}
        self.inside_a_token = np.zeros((256, 256), bool)
        for left, right in merges:
            self.inside_a_token[char_to_byte[left[-1]], char_to_byte[right[0]]] = True

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or ``NO_MERGE`` if there is none."""
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], NO_MERGE)

    @cached_property
    def rank_of_pair(self) -> dict[tuple[int, int], int]:
        """Merge ranks keyed by token id pair, for scalar lookups."""
        pairs = (divmod(pair, 2**32) for pair in self._pairs[:-1].tolist())
        return dict(zip(pairs, self._ranks.tolist()))


class PreTokenizer:
    """Splits text into normalized words, interleaved with the ids of any special tokens."""

    def __init__(self, config: dict, tokenizer: Tokenizer, special_ids: dict[str, int]):
        for token in config["added_tokens"]:
            options = ("single_word", "lstrip", "rstrip", "normalized")
            _require_supported(
                not any(token[option] for option in options), token["content"]
            )
        longest_first = sorted(special_ids, key=len, reverse=True)
        self._special_ids = special_ids
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._steps = [
            _build_normalizer(step)
            for step in _steps(config["normalizer"], "normalizers")
        ]
        pre_tokenizers = _steps(config["pre_tokenizer"], "pretokenizers")
        self._word = regex.compile(_build_word_pattern(pre_tokenizers))
        self._own_normalizer = tokenizer.normalizer
        self._own_splitter = tokenizer.pre_tokenizer
        self._to_bytes = {
            ord(char): byte for byte, char in enumerate(_bytes_to_unicode())
        }

    def __call__(self, text: str) -> list[str | int]:
        words = []
        for i, part in enumerate(self._special.split(text)):
            words += [self._special_ids[part]] if i % 2 else self._words(part)
        return words

    def _words(self, text: str) -> list[str]:
        if any(
            map(_depends_on_unicode_version, set(regex.findall(r"[^\x00-\xff]", text)))
        ):
            # Fall back to the tokenizers library: ten times slower, but uses its own Unicode tables.
            text = self._own_normalizer.normalize_str(text) if self._steps else text
            words = (word for word, _ in self._own_splitter.pre_tokenize_str(text))
            return [
                word.translate(self._to_bytes).encode("latin-1").decode()
                for word in words
            ]
        for step in self._steps:
            text = step(text)
        return self._word.findall(text)


class TokenDecoder:
    """Decodes id lists by concatenating bytes or, with no decoder, joining tokens with spaces."""

    def __init__(self, ids: dict[str, int], decoder: dict | None):
        _require_supported(decoder is None or decoder["type"] == "ByteLevel", decoder)
        self._as_bytes = decoder is not None
        char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
        tokens = [None] * (max(ids.values()) + 2)
        for token, i in ids.items():
            is_byte_encoded = self._as_bytes and all(
                char in char_to_byte for char in token
            )
            tokens[i] = (
                bytes(map(char_to_byte.get, token))
                if is_byte_encoded
                else token.encode()
            )
        self._tokens = pa.array(tokens, pa.binary())

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        counts = ids.value_lengths().fill_null(0).to_numpy()
        if tokens.null_count:
            parent_indices = ids.value_parent_indices().filter(tokens.is_valid())
            tokens = tokens.drop_null()
            counts = np.bincount(parent_indices, minlength=len(ids))
        texts = pc.binary_join(
            to_list_array(tokens, counts), b"" if self._as_bytes else b" "
        )
        if not self._as_bytes:
            return texts.view(pa.string())
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _bytes_to_unicode() -> list[str]:
    """Map printable non-space bytes to themselves, and the rest to code points from 256 up."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(b if chr(b).isprintable() and b != 32 else next(unused_code_points))
        for b in range(256)
    ]


def _depends_on_unicode_version(character: str) -> bool:
    unassigned_in_3_2 = unicodedata.ucd_3_2_0.category(character) == "Cn"
    return unassigned_in_3_2 and unicodedata.category(character)[0] not in "PS"


def _steps(config: dict | None, steps_key: str) -> list[dict]:
    return config.get(steps_key, [config]) if config else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] in ("NFC", "NFD"):
        return partial(unicodedata.normalize, step["type"])
    if step["type"] == "Lowercase":
        # Lowercasing is per character, so the word-final sigma rule must not apply.
        return lambda text: text.replace("Σ", "σ").lower()
    _require_supported(step["type"] == "Replace", step)
    pattern = step["pattern"].get("Regex") or regex.escape(step["pattern"]["String"])
    # Skip no-op replacements: most whitespace matches are already a single space.
    if (pattern, step["content"]) == (r"\s+", " "):
        pattern = r"\s{2,}|[^\S ]"
    return partial(regex.sub, pattern, step["content"].replace("\\", "\\\\"))


def _build_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_WORDS
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported in a tokenizer file: {steps}")


def _require_supported(supported: bool, setting: object) -> None:
    if not supported:
        raise ValueError(f"unsupported in a tokenizer file: {setting}")
