"""Regex rules for secret detection."""

import hashlib
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """Finds the leftmost non-overlapping matches of a Java regex, which must not match the empty string.

    A match is dropped unless it also contains a match of `check`. `hints` act as a prefilter: a text is searched only
    if it contains one of them, so every match must contain one.
    """

    kind: str
    pattern: str
    check: str = ""
    hints: tuple[str, ...] = ()

    @property
    def version(self) -> str:
        """Return a fingerprint of the rule definition, so that editing a rule triggers a full rescan with it."""
        definition = "\0".join([self.pattern, self.check, *self.hints])
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        check=r"""^[^:=]*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}""",
        hints=(":", "="),
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", hints=("AKIA",)),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented credential formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        hints=("PRIVATE KEY",),
    ),
    Rule(
        "github_token", r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,}", hints=("_",)
    ),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", hints=("xox",)),
    Rule("google_key", r"AIza[\w-]{35}", hints=("AIza",)),
    Rule("stripe_key", r"[sr]k_live_[A-Za-z0-9]{16,}", hints=("_live_",)),
    Rule(
        "web_token",
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}",
        hints=(".eyJ",),
    ),
    Rule("bearer", r"Bearer [\w.~+/-]{20,}=*", hints=("Bearer ",)),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]++@", hints=("://",)),
)

RULES = BASE_RULES + FORMAT_RULES
