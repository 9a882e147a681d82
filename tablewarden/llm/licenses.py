"""License detection using conditional compression.

Text that contains a license compresses better when that license is the compression dictionary.
Candidate blocks around license keywords and essential phrases are compressed with each template
as a raw Zstandard dictionary, and the templates are ranked by bytes saved. Licenses that differ by
one clause or digit give nearly the same savings, so the top candidates are then verified with a
word-level diff against the block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tablewarden.llm.batches import Batches, iter_chunks, map_batches
from tablewarden.llm.license_texts import TEMPLATES, LicenseTemplate
from tablewarden.runtime.sizing import ensure_parallelism

MIN_SIMILARITY = 0.75

# Word prefixes common in licenses. Like essential phrases, they mark candidate blocks.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permi",
    "distribut",
    "redistribut",
    "warrant",
    "liab",
)

_WORD_PATTERN = re.compile(r"[^\W_]+")

# A template is a candidate if it saves this fraction of the bytes it would save on its own text,
# with a few bytes of tolerance for entropy coding noise.
_REDUCTION_THRESHOLD = 0.25
_NOISE_BYTES = 10

# Extra words of context in a block, beyond what an unmodified template would need.
_SLACK_WORDS = 8

# Zstandard does not search for matches in the last eight bytes of a dictionary or input.
_PADDING = bytes(range(8))

_FINDING_TYPES = {
    "license": ("string", pa.string()),
    "form": ("string", pa.string()),
    "start": ("long", pa.int64()),
    "end": ("long", pa.int64()),
    "rank": ("int", pa.int32()),
    "reduction": ("double", pa.float64()),
    "similarity": ("double", pa.float64()),
    "missing": ("array<string>", pa.list_(pa.string())),
    "added": ("array<string>", pa.list_(pa.string())),
}


class Finding(NamedTuple):
    """A template match with its span, compression metrics, and missing or added phrases."""

    license: str
    form: str
    start: int
    end: int
    rank: int
    reduction: float
    similarity: float
    missing: list[str]
    added: list[str]

    @property
    def evidence(self) -> float:
        """Score for resolving overlapping findings. Longer, closer matches score higher."""
        return (self.end - self.start) * self.similarity**2


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row per license match, with ``doc_id`` and the ``Finding`` fields.

    ``start`` and ``end`` are code point offsets. ``similarity`` is the ratio of matched words to
    template words plus added words, ignoring case, punctuation and comment markers. Documents
    without a license, including null and empty ones, produce no rows. The scan needs no shuffle.
    """
    for template in templates:
        if not (
            _find_keyword_positions(_tokenize(template.text))
            or _phrases_without_keywords(template)
        ):
            raise ValueError(
                f"no scan would find {template.license}: no cues or essential phrases"
            )
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    scan_fn = partial(
        _scan_batches, templates=tuple(templates), min_similarity=min_similarity
    )
    finding_schema = ", ".join(
        f"{name} {sql_type}" for name, (sql_type, _) in _FINDING_TYPES.items()
    )
    return map_batches(
        ensure_parallelism(texts.dropna(subset="text")),
        scan_fn,
        f"doc_id long, {finding_schema}",
    )


class LicenseScanner:
    """Finds licenses in one text at a time."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_similarity: float
    ) -> None:
        self._plain = _compressor(_PADDING)
        self._templates = [
            _CompiledTemplate(template, self._plain) for template in templates
        ]
        self._min_similarity = min_similarity
        self._longest = round(
            max(len(compiled.words) for compiled in self._templates) / min_similarity
        )
        self._reach = _SLACK_WORDS + max(compiled.reach for compiled in self._templates)
        self._phrases: dict[str, set[tuple[tuple[str, ...], int]]] = {}
        for compiled in self._templates:
            radius = _SLACK_WORDS + round(len(compiled.words) / min_similarity)
            for phrase in _phrases_without_keywords(compiled.template):
                self._phrases.setdefault(phrase[0], set()).add((phrase, radius))
        self._best = lru_cache(maxsize=1024)(self._best)

    def scan(self, text: str) -> list[Finding]:
        """Return non-overlapping findings, sorted by start offset."""
        words, candidates = _tokenize(text), []
        blocks = list(self._blocks(words))
        while blocks:
            start, end = blocks.pop()
            if best := self._best(words[start:end]):
                best = best._replace(start=start + best.start, end=start + best.end)
                candidates.append(best)
                blocks += [(start, best.start), (best.end, end)]

        covered, findings = bytearray(len(words)), []
        spans = (
            [match.span() for match in _WORD_PATTERN.finditer(text)]
            if candidates
            else []
        )
        for candidate in sorted(candidates, key=lambda finding: -finding.evidence):
            if not any(covered[candidate.start : candidate.end]):
                covered[candidate.start : candidate.end] = b"\1" * (
                    candidate.end - candidate.start
                )
                findings.append(
                    candidate._replace(
                        start=spans[candidate.start][0], end=spans[candidate.end - 1][1]
                    )
                )
        return sorted(findings, key=lambda finding: finding.start)

    def _openings(self, words: tuple[str, ...]) -> Iterator[tuple[int, int]]:
        """Yield a window around each keyword and essential phrase, not clipped to the text."""
        for pos in _find_keyword_positions(words):
            yield pos - self._reach, pos + self._reach + 1
        for pos, word in enumerate(words):
            for phrase, radius in self._phrases.get(word, ()):
                if words[pos : pos + len(phrase)] == phrase:
                    yield pos - radius, pos + radius + 1

    def _blocks(self, words: tuple[str, ...]) -> Iterator[tuple[int, int]]:
        """Yield merged windows, splitting long ones into blocks that overlap by a full template."""
        regions: list[list[int]] = []
        for start, end in sorted(self._openings(words)):
            if not regions or start > regions[-1][1]:
                regions.append([max(start, 0), 0])
            regions[-1][1] = max(regions[-1][1], min(end, len(words)))
        for start, end in regions:
            for block_start in range(
                start, max(end - self._longest, start + 1), self._longest
            ):
                yield block_start, min(block_start + 2 * self._longest, end)

    def _best(self, block: tuple[str, ...]) -> Finding | None:
        """Return the best verified match among the templates that compress ``block`` well."""
        data = _encode_words(block) + _PADDING
        vocabulary = set(block)
        candidates = (
            template for template in self._templates if template.essentials_in(data)
        )
        if not any(
            template.share_in(vocabulary) >= self._min_similarity
            for template in candidates
        ):
            return None
        baseline_size = len(self._plain.compress(data))
        ranked = [
            (template.reduction(data, baseline_size), template)
            for template in self._templates
        ]
        ranked.sort(key=lambda entry: -entry[0])
        findings = (
            template.compare(block, rank, reduction)
            for rank, (reduction, template) in enumerate(ranked, 1)
            if reduction >= template.winning_reduction and template.essentials_in(data)
        )
        verified = [f for f in findings if f and f.similarity >= self._min_similarity]
        return max(verified, key=lambda finding: finding.evidence, default=None)


class _CompiledTemplate:
    """A tokenized template and a compressor that uses it as the dictionary."""

    def __init__(
        self, template: LicenseTemplate, baseline_compressor: zstandard.ZstdCompressor
    ) -> None:
        self.template = template
        self.words = _tokenize(template.text)
        self._essentials = [
            _encode_words(_tokenize(phrase)) for phrase in template.essential
        ]
        data = _encode_words(self.words) + _PADDING
        self._compressor = _compressor(data)
        self._full_saving = max(
            len(baseline_compressor.compress(data))
            - len(self._compressor.compress(data)),
            1,
        )
        self.winning_reduction = _REDUCTION_THRESHOLD - _NOISE_BYTES / self._full_saving
        positions = _find_keyword_positions(self.words)
        half_gaps = [
            (next_pos - pos) // 2 for pos, next_pos in zip(positions, positions[1:])
        ]
        self.reach = (
            max(positions[0], len(self.words) - 1 - positions[-1], *half_gaps)
            if positions
            else 0
        )

    def reduction(self, data: bytes, baseline_size: int) -> float:
        return (
            baseline_size - len(self._compressor.compress(data))
        ) / self._full_saving

    def essentials_in(self, data: bytes) -> bool:
        return all(phrase in data for phrase in self._essentials)

    def share_in(self, vocabulary: set[str]) -> float:
        """Return an upper bound on the similarity to any block with this vocabulary."""
        return sum(word in vocabulary for word in self.words) / len(self.words)

    def compare(
        self, block: Sequence[str], rank: int, reduction: float
    ) -> Finding | None:
        """Compute a word-level diff of the template against the best-matching span of ``block``."""
        matches = _find_densest_matches(
            SequenceMatcher(None, self.words, block, False).get_matching_blocks()
        )
        if not matches:
            return None
        start = matches[0][1]
        end = matches[-1][1] + matches[-1][2]
        if not self.essentials_in(_encode_words(block[start:end])):
            return None
        missing = []
        added = []
        template_pos = 0
        block_pos = start
        for template_match_start, block_match_start, size in [
            *matches,
            (len(self.words), end, 0),
        ]:
            missing.append(" ".join(self.words[template_pos:template_match_start]))
            added.append(" ".join(block[block_pos:block_match_start]))
            template_pos = template_match_start + size
            block_pos = block_match_start + size
        n_matched = sum(size for _, _, size in matches)
        similarity = n_matched / (len(self.words) + end - start - n_matched)
        differences = [list(filter(None, phrases)) for phrases in (missing, added)]
        return Finding(
            *self.template[:2], start, end, rank, reduction, similarity, *differences
        )


def _find_densest_matches(
    matches: Sequence[tuple[int, int, int]],
) -> Sequence[tuple[int, int, int]]:
    """Return the best-scoring run of matches: +1 per matched word, -0.5 per skipped block word."""
    best_slice = slice(0)
    best_score = 0.0
    run_start = 0
    score = 0.0
    prev_end = 0
    for i, (_, start, size) in enumerate(matches):
        score -= (start - prev_end) / 2
        if score <= 0:
            run_start, score = i, 0.0
        score, prev_end = score + size, start + size
        if score > best_score:
            best_slice = slice(run_start, i + 1)
            best_score = score
    return matches[best_slice]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with fixed parameters.

    Compression level presets vary with the dictionary, which would distort the measured savings.
    """
    params = zstandard.ZstdCompressionParameters(
        window_log=17,
        hash_log=12,
        chain_log=12,
        search_log=5,
        min_match=6,
        strategy=zstandard.STRATEGY_BTLAZY2,
    )
    raw_dict = zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)
    raw_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


def _tokenize(text: str) -> tuple[str, ...]:
    return tuple(map(str.lower, _WORD_PATTERN.findall(text)))


def _encode_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _find_keyword_positions(words: Sequence[str]) -> list[int]:
    return [pos for pos, word in enumerate(words) if word.startswith(LICENSE_KEYWORDS)]


def _phrases_without_keywords(template: LicenseTemplate) -> list[tuple[str, ...]]:
    """Return the tokenized essential phrases that contain no license keyword."""
    return [
        words
        for words in map(_tokenize, template.essential)
        if words and not _find_keyword_positions(words)
    ]


def _build_prefilter_pattern(templates: Sequence[LicenseTemplate]) -> str:
    """Build a regex that matches any text containing a license keyword or essential phrase."""
    phrases = {
        r"[\W_]+".join(words)
        for template in templates
        for words in _phrases_without_keywords(template)
    }
    return "|".join(
        [
            *LICENSE_KEYWORDS,
            *(rf"(?:^|[\W_]){phrase}(?:[\W_]|$)" for phrase in sorted(phrases)),
        ]
    )


def _scan_batches(
    batches: Batches, templates: Sequence[LicenseTemplate], min_similarity: float
) -> Batches:
    scanner = LicenseScanner(templates, min_similarity)
    pattern = _build_prefilter_pattern(templates)
    fields = [
        ("doc_id", pa.int64()),
        *((name, arrow_type) for name, (_, arrow_type) in _FINDING_TYPES.items()),
    ]
    for batch in iter_chunks(batches):
        is_candidate = pc.match_substring_regex(
            batch["text"], pattern, ignore_case=True
        )
        docs = batch.filter(is_candidate).to_pylist()
        rows = [
            (doc["doc_id"], *finding)
            for doc in docs
            for finding in scanner.scan(doc["text"])
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))
