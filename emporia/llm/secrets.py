"""Finding secrets in texts by fixed patterns and by compression novelty.

Fixed patterns catch assignments (``token = "..."``), cloud access keys and long
hexadecimal strings.  Other secrets have no fixed shape, but they do not
compress: every long string near a word such as "bearer" or "credential", on the
same line or another, is compressed by zstandard with a dictionary made of common
identifiers and of the text around it.  The dictionary also knows how often each
letter stands in words, so that words it has never seen get shorter too.  Names,
paths and repeated values shrink; random material keeps its length and is reported.
Strings near a reported one are tried as well, as keys often stand in lists.

A null text has no spans.  Repeated rows give repeated results.
"""

from __future__ import annotations

import functools
import hashlib
import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.batches import add_columns, table

KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# Every assignment holds one of these once its letters are lower-cased.
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

# Words that announce a credential.
SENSITIVE = re.compile(r"(?i:bearer|authorization|credential|private[_ ]?key|access[_ ]?key|client[_ ]?id|signature|session|cookie|passphrase|pwd|secret|token|passw|api[_ -]?key)", re.ASCII)
# A long string without blanks; base64 text that is wrapped into full lines is one string.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{15,}[A-Za-z0-9+/_=-](?:(?<=[A-Za-z0-9+/=]{40})\r?\n[A-Za-z0-9+/=]+(?=\r?\n|\Z))*")
SENSITIVE_WORDS = ("bearer", "authorization", "credential", "key", "client", "signature", "session", "cookie", "passphrase", "pwd", "secret", "token", "passw")

# Strings that stand where secrets stand but are none: names, placeholders, well-known values.
IDENTIFIERS = b"""
access_key_id secret_access_key client_id client_secret private_key public_key api_key auth_token
refresh_token session_token csrf_token authorization bearer credentials username password passphrase
your_api_key_here your-token-here changeme placeholder example_value xxxxxxxxxxxxxxxx 0000000000000000
1234567890123456 0123456789abcdef abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ
application/json content-type text/plain https://www.example.com/ http://localhost:8080/ /usr/local/bin/
import from return function const static public private class self this null none true false
get_value set_value configuration environment variable connection_string database_url timeout_seconds
20200101 20210101 20220101 20230101 20240101 20250101 version release build
"""


# Ordinary words and names in program code, for the frequencies of letters.
PROSE = b"""
the quick answer to your question about international communication and administration of the environment
we would like to know whether the well-known representatives of different departments understand the requirements
which characteristics of the infrastructure make straightforward recommendations for next week unfortunately impossible
half of the brothers walked back through the village while their neighbours kept working in the workshop
die verantwortung der gesellschaft und entwicklung wissenschaftliche zusammenarbeit geschwindigkeit
la responsabilidad de las administraciones internacionales el desarrollo de conocimientos particularmente
getConnectionTimeout setDefaultLocale HttpRequestHandler parseJsonObject UserService isVisible onClick MainWindow
BufferedReader FileNotFoundException ValueError NumberFormat KeyEvent LinkedList createElement appendChild
les gouvernements et les environnements professionnels immediatement developpement caracteristiques
"""


# What a string is compressed behind, so that only its own bytes count and not those that any output begins with.
LEAD = b"Few people there had ever seen him smile, yet nobody at the table would say so aloud; they drank coffee and left early."


@functools.cache
def letter_frequencies() -> bytes:
    """A zstandard dictionary trained on words; more text can be put behind it."""
    lines = [line + b" " for line in PROSE.splitlines() if line]
    return zstandard.train_dictionary(1024, lines * 20, level=3).as_bytes()


class NoveltyMeter:
    """Marginal compressed bytes of a string, given the text around it and common identifiers."""

    def __init__(self, level: int = 3):
        self.params = zstandard.ZstdCompressionParameters.from_level(level, write_checksum=0, write_content_size=0, write_dict_id=0)

    def bytes_per_byte(self, candidate: str, around: str) -> float:
        """The share of its length that the string costs, or its costliest part: long ones are measured in pieces of up to 64."""
        known = letter_frequencies() + IDENTIFIERS + around.encode("utf-8", "replace")
        press = zstandard.ZstdCompressor(compression_params=self.params, dict_data=zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_FULLDICT))
        lead = len(press.compress(LEAD))
        parts = set(re.findall(r"\S{16,64}", candidate) + re.findall("[A-Za-z0-9]{16,64}", candidate))
        # Names in capitals are words as well.
        folded = (x.lower() if x.isupper() and not re.search("[0-9]", x) else x for x in parts)
        return max((len(press.compress(LEAD + x.encode())) - lead) / len(x) for x in folded)


def surroundings(text: str, start: int, end: int, chars: int) -> str:
    """Up to ``chars`` of text on each side of a string, without its other copies: a secret that stands twice is one still."""
    before, after = text[max(0, start - chars) : start], text[end : end + chars]
    # What the outer edges cut off may be the rest of a copy.
    if start > chars:
        before = re.sub(rf"\A\S{{1,{end - start}}}", "", before)
    if end + chars < len(text):
        after = re.sub(rf"\S{{1,{end - start}}}\Z", "", after)
    return before.replace(text[start:end], " ") + "\n" + after.replace(text[start:end], " ")


def find_spans(text: str, meter: NoveltyMeter, novelty: float, context_chars: int, near_chars: int) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret, sorted by start, then kind."""
    lower = text.lower()
    spans = []
    if any(w in lower for w in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if any(w in lower for w in SENSITIVE_WORDS):
        known = sorted(spans)
        starts, reach = [s for s, _, _ in known], list(accumulate((e for _, _, e in known), max))
        words = [m.span() for m in SENSITIVE.finditer(text)]
        word_starts, word_ends = [w for w, _ in words], [w for _, w in words]
        last = -near_chars - 1  # end of the last string reported here
        for m in CANDIDATE.finditer(text) if words else ():
            start, end = m.span()
            near = bisect_left(word_ends, start - near_chars) < bisect_right(word_starts, end + near_chars)
            if not near and start - last > near_chars:
                continue
            before = bisect_right(starts, start)
            if before and reach[before - 1] >= end:  # inside a span that is reported anyway
                last = end
                continue
            if meter.bytes_per_byte(m[0], surroundings(text, start, end, context_chars)) >= novelty:
                spans.append((start, 3, end))
                last = end
    return sorted(spans)


def joined(spans) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def redacted(text: str, spans, mask: str) -> str:
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join(out) + text[at:]


def scan_secrets(docs: DataFrame, novelty: float = 0.85, context_chars: int = 2000, near_chars: int = 100, mask: str = "[REDACTED]") -> DataFrame:
    """``docs`` with ``secret_spans`` (array of start, kind, end) and ``redacted_text`` (null if nothing was found).

    ``novelty`` is the least share of its own length that a candidate must cost
    when compressed; ``context_chars`` of text on each side prime the dictionary;
    ``near_chars`` is how far from a sensitive word a candidate may stand.
    Offsets count code points, the end is exclusive.
    """

    def make():
        meter = NoveltyMeter()

        def compute(texts):
            found = [find_spans(t, meter, novelty, context_chars, near_chars) if t else [] for t in texts]
            return [
                [[{"start": s, "kind": KINDS[k], "end": e} for s, k, e in spans] for spans in found],
                [redacted(t, spans, mask) if spans else None for t, spans in zip(texts, found)],
            ]

        return compute

    return add_columns(docs, "secret_spans array<struct<start:int,kind:string,end:int>>, redacted_text string", make)


def redact_secrets(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with a mask in place of every secret; ``n_chars`` follows the text.  Settings as in ``scan_secrets``."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row")
    scanned = scan_secrets(docs.select("text", row), **settings)
    masked = F.col("redacted_text")
    changed = {"text": masked, "n_chars": F.length(masked).cast("long")}
    original = lambda c: F.col("__row").getField(c)
    return scanned.select(*[(F.when(masked.isNotNull(), changed[c]).otherwise(original(c)) if c in changed else original(c)).alias(c) for c in docs.columns])


def secret_report(spark: SparkSession, source: str) -> DataFrame:
    """Per document: how many secrets of each fixed pattern, a digest of their places, and all places."""

    def make():
        def compute(found):
            rows = [[(s["start"], KINDS.index(s["kind"]), s["end"]) for s in spans] for spans in found]
            base = [[s for s in spans if s[1] < 3] for spans in rows]
            count = lambda kind: [sum(s[1] == kind for s in spans) for spans in base]
            return [count(0), count(1), count(2), [hashlib.sha256(joined(b).encode()).hexdigest() for b in base], [joined(r) for r in rows]]

        return compute

    found = scan_secrets(table(spark, source, "documents").select("doc_id", "text")).select("doc_id", "secret_spans")
    return add_columns(
        found,
        "n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
        make,
        text="secret_spans",
        drop=("secret_spans",),
    )
