"""Detection of short license notices, with fuzzy matching to tolerate misspellings.

A notice that allows k edits is split into k + 1 seeds, so every match contains at least one seed
unchanged. An Aho-Corasick automaton finds all seeds in a single pass over the text, and a fuzzy
regex verifies only a small window around each one. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobmill.llm.documents import WORD_NORMALIZATION_TABLE, unwrap_doc, row_as_struct
from jobmill.llm.tasks import map_texts


class LicenseNotice(NamedTuple):
    """A phrase identifying a license. The distinguishing words in `exact` must match exactly."""

    label: str
    phrase: str
    exact: str = ""


# The most common wordings of three licenses, counted separately in reports.
BASE_NOTICES = (
    LicenseNotice("mit", "under the mit license", "mit"),
    LicenseNotice("apache-2", "apache license version 2", "2"),
    LicenseNotice("cc-by-nc", "cc by nc", "nc"),
)

# Common short-form license notices.
NOTICES = (
    *BASE_NOTICES,
    LicenseNotice("mit", "permission is hereby granted free of charge"),
    LicenseNotice("mit", "spdx license identifier mit", "mit"),
    LicenseNotice("apache-2", "spdx license identifier apache 2", "2"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms"),
    LicenseNotice("gpl", "gnu general public license", "gnu"),
    LicenseNotice("lgpl", "gnu lesser general public license", "gnu"),
    LicenseNotice("agpl", "gnu affero general public license", "gnu"),
    LicenseNotice("mpl", "mozilla public license"),
    LicenseNotice("epl", "eclipse public license"),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial"),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike"),
    LicenseNotice("cc-by-sa", "cc by sa", "sa"),
    LicenseNotice("cc-by-nd", "cc by nd", "nd"),
    LicenseNotice("cc0", "cc0 1 0 universal", "cc0"),
    LicenseNotice("public-domain", "released into the public domain"),
    LicenseNotice("proprietary", "all rights reserved"),
)

_MATCH_SCHEMA = (
    "label: string, phrase: string, edits: int, word: long, start: long, end: long"
)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = NOTICES,
    *,
    chars_per_edit: int = 10,
    max_edits: int = 3,
) -> DataFrame:
    """Annotate each row with `n_words` and the license `notices` found, ordered by position.

    Texts and phrases are tokenized into words: runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. Matches cover whole words. Each has the notice's `label` and
    `phrase`, the number of `edits`, the zero-based index of its first `word`, and its span,
    `text[start:end]`. All exact matches are reported. A fuzzy match is dropped if it overlaps one
    with fewer edits; on a tie, the earlier match is kept.

    Null and empty texts have no words or notices, and long texts are never truncated. Rows are
    scanned independently, so duplicate rows, null ids and empty input need no special handling.

    Args:
        chars_per_edit: Phrase characters required per allowed insertion, deletion or substitution.
        max_edits: Maximum edit distance for any phrase.
    """
    if not notices or not all(_tokenize(notice.phrase.encode()) for notice in notices):
        raise ValueError("give one notice or more, each with a word in its phrase")
    if chars_per_edit < 2 or max_edits < 0:
        raise ValueError("chars_per_edit must be at least 2, and max_edits at least 0")
    make_scanner = partial(_LicenseScanner, tuple(notices), chars_per_edit, max_edits)
    result = map_texts(
        make_scanner, f"struct<n_words: long, notices: array<struct<{_MATCH_SCHEMA}>>>"
    )
    scanned = docs.select(row_as_struct(), result.alias("found"))
    return unwrap_doc(
        scanned, n_words=col("found.n_words"), notices=col("found.notices")
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(WORD_NORMALIZATION_TABLE).split()


class _NoticeMatch(NamedTuple):
    edits: int
    start: int
    end: int
    notice: int


class _LicenseScanner:
    def __init__(
        self, notices: Sequence[LicenseNotice], chars_per_edit: int, max_edits: int
    ) -> None:
        self._notices = notices
        self._phrases = [
            b" ".join(_tokenize(notice.phrase.encode())).decode() for notice in notices
        ]
        self._allowed = [
            min(len(phrase) // chars_per_edit, max_edits) for phrase in self._phrases
        ]
        seed_positions = defaultdict(list)
        for index, (phrase, edit_limit) in enumerate(
            zip(self._phrases, self._allowed, strict=True)
        ):
            boundaries = [
                len(phrase) * i // (edit_limit + 1) for i in range(edit_limit + 2)
            ]
            for start, end in pairwise(boundaries):
                seed_positions[phrase[start:end]].append((index, end))
        self._seeds = ahocorasick.Automaton()
        for seed, positions in seed_positions.items():
            self._seeds.add_word(seed, positions)
        self._seeds.make_automaton()
        self._closest = lru_cache(maxsize=10_000)(self._verify)

    def __call__(self, text: bytes) -> tuple[int, list[tuple]]:
        words = _tokenize(text)
        normalized = b" ".join([b"", *words, b""]).decode(errors="replace")
        matches = _remove_overlaps(set(self._hits(normalized)), len(normalized))
        return len(words), (
            list(self._locate(matches, normalized, text)) if matches else []
        )

    def _hits(self, normalized: str) -> Iterator[_NoticeMatch]:
        seeds = self._seeds.iter(normalized)
        candidates = {
            (index, last + 1 - end)
            for last, positions in seeds
            for index, end in positions
        }
        for index, start in candidates:
            margin = self._allowed[index] + 1
            low = max(start - margin, 0)
            high = start + len(self._phrases[index]) + margin
            for edits, match_start, match_end in self._closest(
                index, normalized[low:high]
            ):
                yield _NoticeMatch(edits, low + match_start, low + match_end, index)

    def _verify(self, notice_index: int, window: str) -> list[tuple[int, int, int]]:
        """Return (edits, start, end) for the matches in `window` with the fewest edits."""
        phrase = regex.escape(self._phrases[notice_index])
        required_words = set(_tokenize(self._notices[notice_index].exact.encode()))
        for edits in range(self._allowed[notice_index] + 1):
            pattern = f"(?<= )(?:{phrase}){{e<={edits}}}(?= )"
            matches = regex.finditer(pattern, window, overlapped=True)
            if spans := [
                m.span()
                for m in matches
                if required_words <= set(m[0].encode().split())
            ]:
                return [(edits, *span) for span in spans]
        return []

    def _locate(
        self, matches: list[_NoticeMatch], normalized: str, text: bytes
    ) -> Iterator[tuple]:
        """Map sorted match spans from the normalized text to offsets in the original text."""
        translated = text.translate(WORD_NORMALIZATION_TABLE).decode(errors="replace")
        spans = [word.span() for word in regex.finditer("[^ ]+", translated)]
        first_word, offset = -1, 0
        for match in matches:
            first_word = first_word + normalized.count(" ", offset, match.start)
            offset = match.start
            last_word = first_word + normalized.count(" ", match.start, match.end)
            label, phrase, _ = self._notices[match.notice]
            yield label, phrase, match.edits, first_word, spans[first_word][0], spans[
                last_word
            ][1]


def _remove_overlaps(
    matches: set[_NoticeMatch], text_length: int
) -> list[_NoticeMatch]:
    covered = bytearray(text_length if matches else 0)
    selected = []
    for match in sorted(matches):
        if match.edits == 0 or not any(covered[match.start : match.end]):
            covered[match.start : match.end] = b"\1" * (match.end - match.start)
            selected.append(match)
    return sorted(selected, key=lambda match: (match.start, match.notice))
