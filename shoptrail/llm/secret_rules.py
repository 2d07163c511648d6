"""Regex rules for detecting credentials, each versioned by a hash of its definition."""

import hashlib
import json
import re
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports capture `group` of `pattern` as a `kind` of secret if it has at least `min_length` characters.

    Matches are leftmost and non-overlapping. The pattern must behave identically in RE2 and in Python's ASCII mode.
    With `whole_match`, the length check still applies to the group, but the reported span covers the full match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        # Omit disabled options from the hash so that ledgers written without them stay valid.
        definition = [value for value in astuple(self) if value is not False]
        return f"{self.kind}@{hashlib.sha256(json.dumps(definition).encode()).hexdigest()[:12]}"

    def spans(self, texts: pa.Array) -> list[tuple[int, int, int]]:
        """Return (row index, start, exclusive end) per secret, in code points. RE2 prefilters the texts for speed."""
        pattern = re.compile(self.pattern, re.ASCII)
        return [
            (row, *match.span(0 if self.whole_match else self.group))
            for row in np.flatnonzero(
                pc.match_substring_regex(texts, self.pattern)
            ).tolist()
            for match in pattern.finditer(texts[row].as_py())
            if len(match[self.group] or "") >= self.min_length
        ]


# Values assigned to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Published credential formats: PEM keys, JSON web tokens, passwords in URLs, bearer headers and prefixed API tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:-?[^-])*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/:@]+)@\w", 1, 4),
    SecretRule("bearer", r"\bBearer +([\w.~+/-]{20,}=*)", 1),
    SecretRule(
        "prefixed",
        r"\b(?:gh[oprsu]_\w{36,}|glpat-[\w-]{20,}|xox[abprs]-[\w-]{20,}|[rs]k_live_\w{20,})",
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES

# Reports cover the whole assignment, including the name, whereas masking replaces only the value.
REPORT_RULES = tuple(
    replace(rule, whole_match=rule.kind == "assign") for rule in DEFAULT_RULES
)
