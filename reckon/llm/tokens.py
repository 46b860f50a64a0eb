"""Token ids of whole texts, from a tokenizer file of the tokenizers library."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

# A single space before a visible character starts a new piece under the
# byte-level split rule, so such pieces are encoded once and reused.
PIECE = re.compile(r" (?=\S)")
# Characters encoded together, and pieces remembered by one worker.
STRETCH = 1 << 20
REMEMBERED = 400_000


class TextEncoder:
    """Encodes texts as the tokenizer does without its special framing tokens.

    ``encode`` yields little-endian unsigned 32-bit ids as bytes.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self.size = self._tokenizer.get_vocab_size()
        rules = json.loads(self._tokenizer.to_str())
        split = rules.get("pre_tokenizer") or {}
        added = rules.get("added_tokens") or []
        self._by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                          and not split.get("add_prefix_space") and not rules.get("normalizer")
                          and not any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in added))
        # Tokens that start with a space (shown as this letter) also start a piece.
        names = [self._tokenizer.id_to_token(i) or "" for i in range(self.size)]
        self._starts_piece = np.array([t.startswith("\u0120") for t in names])
        self._known: dict[str, bytes] = {"": b""}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _piece_ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece after its leading space, if it has no other; encoded as joined texts, which is faster."""
        found: list[bytes] = []
        for data in self._ids([" " + " ".join(pieces[i:i + 500]) for i in range(0, len(pieces), 500)]):
            starts = 4 * np.flatnonzero(self._starts_piece[np.frombuffer(data, "<u4")])
            cuts = [*starts.tolist(), len(data)]
            found += [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        return found

    def _stretches(self, text: str) -> Iterator[str]:
        """Parts of a long text, cut where pieces start."""
        start = 0
        while self._by_piece and len(text) - start > STRETCH and (cut := PIECE.search(text, start + STRETCH)):
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:]

    def _encode_group(self, parts: list[str]) -> list[bytes]:
        if not self._by_piece:
            return self._ids(parts)
        split = [PIECE.split(p) for p in parts]
        heads = self._ids([p[0] for p in split])
        if len(self._known) > REMEMBERED:
            self._known = {"": b""}
        known, seen = self._known, set()
        for p in split:
            p[0] = ""
            seen.update(p)
        new = [x for x in seen if x not in known]
        plain, spaced = [x for x in new if " " not in x], [x for x in new if " " in x]
        known.update(zip(plain, self._piece_ids(plain), strict=True))
        known.update(zip(spaced, self._ids([" " + x for x in spaced]), strict=True))
        return [head + b"".join(map(known.__getitem__, p)) for head, p in zip(heads, split, strict=True)]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text in turn; a missing text is an empty one."""
        group: list[str] = []
        ends: list[int] = []
        size = 0

        def flush() -> Iterator[bytes]:
            done, start = self._encode_group(group), 0
            for end in ends:
                yield done[start] if end == start + 1 else b"".join(done[start:end])
                start = end

        for text in texts:
            for part in self._stretches(text or ""):
                group.append(part)
                size += len(part)
            ends.append(len(group))
            if size >= STRETCH:
                yield from flush()
                group, ends, size = [], [], 0
        if group:
            yield from flush()


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this worker process, which keeps the pieces it knows from task to task."""
    return TextEncoder(tokenizer_file)
