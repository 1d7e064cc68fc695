"""Detection of license texts and notices in documents using conditional compression.

A block containing a license compresses much better when that license is the compression dictionary.
This ranks all templates cheaply and tolerates rewording, but cannot distinguish version 2 from version 3,
and surrounding text can mask the saving on a short notice. The ranking therefore prunes no templates:
each is aligned with the block word by word, at the offsets suggested by matching bigrams.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from difflib import SequenceMatcher
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkrank.functions.columns import aliased_columns
from linkrank.llm.batches import Batches, slice_batches
from linkrank.llm.columns import select_id_and_text
from linkrank.llm.license_templates import TEMPLATES

# Candidate blocks are the text within CONTEXT_MARGIN characters of one of these keywords.
LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]e|copyright|rights\W+reserved|permission|redistribut|warrant|liab|damages|public\W+domain"
    r"|gpl|\bcc\W?(?:by|0)\b"
)
CONTEXT_MARGIN = 200
# Captures a word, or a version number without its "v" prefix.
WORD_PATTERN = re.compile(r"(?:\bv(?=\d))?(\d+(?:\.\d+)*|[^\W\d_]+)", re.IGNORECASE)
LIST_NUMBER_PATTERN = re.compile(r"^[ \t#*/]{0,12}\(?\d[.)](?= [A-Z])", re.MULTILINE)

# Differences in stop words are ignored; a difference in a discriminative word or number rejects the match.
STOP_WORDS = frozenset(
    "a an the of terms v version international universal unported".split()
)
DISCRIMINATIVE_WORDS = frozenset(
    "affero agpl apache attribution bsd by cc gnu gpl isc later lesser lgpl mit mozilla mpl nc nd neither never no "
    "noderivatives noderivs non noncommercial nor not only sa sharealike".split()
)
# Matches a negation just before a notice, e.g. "not released under".
NEGATION_PATTERN = re.compile(r"\b(?:not|never|no longer) +(?:\w+ +)?\Z", re.IGNORECASE)

# These settings disable entropy coding of literals, whose noise would mask the saving on a short notice.
COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 4,
    "hash_log": 14,
}

SCHEMA = (
    "doc_id long, matches array<struct<license: string, start: long, stop: long, saving: double,"
    " missing: array<string>, extra: array<string>>>"
)


@dataclass(frozen=True)
class LicenseMatch:
    """The span of a detected license, with the words ``missing`` or ``extra`` relative to its template."""

    license: str
    start: int
    stop: int
    saving: float
    missing: list[str]
    extra: list[str]

    @property
    def agreement(self) -> int:
        return self.stop - self.start - 2 * len(self.extra) - len(self.missing)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    cues: str = LICENSE_KEYWORD_PATTERN,
    tolerance: float = 0.15,
) -> DataFrame:
    """Detect licenses and return one ``(doc_id, licenses, matches)`` row per input row.

    ``templates`` are (license, text) pairs, and each text must match the ``cues`` keyword regex. A
    template matches if missing and extra words each amount to at most a ``tolerance`` fraction of its
    words, and none is a number, a negation or part of a license name. Case, punctuation and line breaks
    are ignored. Each match reports its character span (zero-based, ``stop`` exclusive), the bytes saved
    per template byte, and the differing words. Among overlapping matches, the one with the most matching
    words is kept, with ties broken by license name.

    The full text is scanned. Null or empty text yields no licenses. Duplicate rows and null
    ids pass through, and extra columns are ignored.
    """
    if undetectable_licenses := [
        name for name, wording in templates if not re.search(cues, wording)
    ]:
        raise ValueError(
            f"no cue occurs in the templates of {', '.join(undetectable_licenses)}, so they would never be found"
        )
    schema = to_arrow_schema(StructType.fromDDL(SCHEMA))

    def scan_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(templates, cues, tolerance)
        for batch in slice_batches(batches):
            texts = pc.if_else(
                pc.match_substring_regex(batch["text"], cues), batch["text"], ""
            )
            matches = [
                [vars(match) for match in scanner.scan(text)]
                for text in texts.to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "matches": matches}, schema
            )

    scanned_docs = select_id_and_text(docs).mapInArrow(scan_batches, SCHEMA)
    return scanned_docs.select(
        "doc_id",
        *aliased_columns(licenses="sort_array(array_distinct(matches.license))"),
        "matches",
    )


class LicenseScanner:
    """Per-task scanner that loads each template into its own compressor as a raw dictionary."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], cues: str, tolerance: float
    ):
        self._templates = [
            _Template(name, wording, tolerance) for name, wording in templates
        ]
        self._cues = re.compile(cues)
        self._plain = _build_compressor(b"\0" * 8)
        # Long blocks are scanned in sliding windows that overlap by more than the longest template.
        self._stride = 2 * max(
            (len(template.words) for template in self._templates), default=1
        )

    def scan(self, text: str) -> list[LicenseMatch]:
        matches = []
        for start, stop in self._blocks(text):
            words, spans = _words(text[start:stop])
            for match in self._read_block(words):
                matches.append(
                    replace(
                        match,
                        start=start + spans[match.start][0],
                        stop=start + spans[match.stop - 1][1],
                    )
                )
        return [
            match
            for match in matches
            if not NEGATION_PATTERN.search(
                text, max(0, match.start - CONTEXT_MARGIN), match.start
            )
        ]

    def rank(self, words: Sequence[str]) -> list[tuple[float, "_Template"]]:
        """Rank all templates by bytes saved on ``words`` per template byte, including those that save nothing."""
        block = _encode_words(words)
        baseline_size = len(self._plain.compress(block))
        savings = [
            ((baseline_size - len(t.compressor.compress(block))) / t.size, t)
            for t in self._templates
        ]
        return sorted(savings, key=lambda entry: -entry[0])

    def _blocks(self, text: str) -> list[list[int]]:
        blocks = []
        for keyword_match in self._cues.finditer(text):
            if not blocks or keyword_match.start() - CONTEXT_MARGIN > blocks[-1][1]:
                blocks.append([max(0, keyword_match.start() - CONTEXT_MARGIN), 0])
            blocks[-1][1] = keyword_match.end() + CONTEXT_MARGIN
        return blocks

    def _read_block(self, words: list[str]) -> list[LicenseMatch]:
        """Return a block's non-overlapping matches, with spans given as word offsets."""
        candidates = [
            replace(
                match, start=window_start + match.start, stop=window_start + match.stop
            )
            for window_start in range(
                0, max(1, len(words) - self._stride), self._stride
            )
            for match in self._confirm(
                words[window_start : window_start + 2 * self._stride]
            )
        ]
        selected_matches, covered_positions = [], set()
        for match in sorted(
            candidates, key=lambda match: (-match.agreement, match.license, match.start)
        ):
            if covered_positions.isdisjoint(range(match.start, match.stop)):
                selected_matches.append(match)
                covered_positions.update(range(match.start, match.stop))
        return sorted(selected_matches, key=lambda match: match.start)

    def _confirm(self, words: list[str]) -> list[LicenseMatch]:
        """Return the matches for all templates in rank order. Matches may overlap."""
        return [
            match
            for saving, template in self.rank(words)
            for match in template.find(words, saving)
        ]


class _Template:
    def __init__(self, name: str, wording: str, tolerance: float):
        self.name, self.words = name, _words(wording)[0]
        self.size, self.compressor = len(_encode_words(self.words)), _build_compressor(
            _encode_words(self.words)
        )
        self._allowed = int(tolerance * len(self.words))
        self._pairs = {
            bigram: position for position, bigram in enumerate(pairwise(self.words))
        }

    def find(self, words: list[str], saving: float) -> Iterator[LicenseMatch]:
        """Align the template at each start offset supported by enough matching bigrams."""
        offset_votes = Counter(
            position - self._pairs[bigram]
            for position, bigram in enumerate(pairwise(words))
            if bigram in self._pairs
        )
        margin = self._allowed + 4
        for start in (
            start
            for start, count in offset_votes.items()
            if count > len(self.words) // 10
        ):
            window_start = max(0, start - margin)
            stop = start + len(self.words)
            if start >= 0 and words[start:stop] == self.words:
                yield LicenseMatch(self.name, start, stop, saving, [], [])
            elif match := self._align(words[window_start : stop + margin], saving):
                yield replace(
                    match,
                    start=window_start + match.start,
                    stop=window_start + match.stop,
                )

    def _align(self, words: list[str], saving: float) -> LicenseMatch | None:
        opcodes = SequenceMatcher(None, self.words, words, autojunk=False).get_opcodes()
        equal_spans = [
            (start, stop) for tag, _, _, start, stop in opcodes if tag == "equal"
        ]
        match_start = equal_spans[0][0]
        match_stop = equal_spans[-1][1]
        missing, extra = [], []
        for _, template_start, template_stop, start, stop in (
            opcode for opcode in opcodes if opcode[0] != "equal"
        ):
            missing += self.words[template_start:template_stop]
            extra += words[max(start, match_start) : min(stop, match_stop)]
        exceeds_tolerance = any(
            sum(word not in STOP_WORDS for word in diff_words) > self._allowed
            for diff_words in (missing, extra)
        )
        has_discriminative_diff = any(
            word in DISCRIMINATIVE_WORDS or word[0].isdigit()
            for word in missing + extra
        )
        return (
            None
            if exceeds_tolerance or has_discriminative_diff
            else LicenseMatch(
                self.name, match_start, match_stop, saving, missing, extra
            )
        )


def _words(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Tokenize text into normalized words and their character spans, skipping list item numbers."""
    word_matches = list(
        WORD_PATTERN.finditer(
            LIST_NUMBER_PATTERN.sub(lambda match: " " * len(match[0]), text)
        )
    )
    words = [
        match[1].lower().replace("licence", "license").removesuffix(".0")
        for match in word_matches
    ]
    return words, [match.span() for match in word_matches]


def _encode_words(words: Sequence[str]) -> bytes:
    """Encode words for compression, with padding because zstd does not search the last eight bytes for matches."""
    return f" {' '.join(words)} ".encode() + b"\0" * 8


def _build_compressor(dictionary_bytes: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(**COMPRESSION_PARAMS)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
