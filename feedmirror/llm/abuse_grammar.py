"""A pattern grammar for abusive clauses, implemented as a cascade of five weighted transducers.

The lexicon maps each word to a one-letter tag. The insult and threat transducers may each select one word of a
clause as its *focus*, and only paths with exactly one focus are accepted. The target, negation and reported-speech
transducers then weight that focus by its context. For example, "you idiot", "you are no idiot" and "she called him an
idiot" match with three different weights, and "kill the process" does not match at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import cache, reduce

import ahocorasick

from feedmirror.llm.transducers import Arc, Features, Transducer

WORD, INSULT, MILD_INSULT, HARM, INTENT, TARGET, NEGATOR, REPORT, QUOTE, FOCUS, STOP = (
    ALPHABET
) = "wimhftnrq*."

REPEATED = "repeated"
STEM_WILDCARD = "*"
STEM_LENGTHS = range(3, 9)

# Built-in vocabulary for each tag, in English, German, French and Spanish.
WORDS_BY_TAG = {
    INSULT: """
        idiot idiots moron morons imbecile stupid dumbass loser losers scum scumbag bastard asshole bitch cretin
        dummkopf arschloch vollidiot trottel abschaum
        connard connasse imbécile crétin abruti salaud
        idiota imbécil estúpido gilipollas pendejo cabrón
    """,
    HARM: """
        kill murder hurt stab shoot strangle torture punch
        töten umbringen erschießen verprügeln
        tuer frapper étrangler égorger
        matar golpear apuñalar estrangular
    """,
    INTENT: """
        will i'll we'll gonna going shall should must
        werde werden
        vais allons
        voy vamos
    """,
    TARGET: """
        you your you're yourself him her them
        du dich dir euch ihn
        tu toi vous te
        tú usted eres
    """,
    NEGATOR: """
        not no never nobody isn't aren't wasn't weren't don't doesn't didn't won't wouldn't
        nicht kein keine nie niemals
        pas jamais
        nunca jamás
    """,
    REPORT: """
        said says wrote writes told called calls claimed quoted reported shouted
        sagte schrieb nannte
        dit écrit traité
        dijo escribió llamó
    """,
    STOP: "but aber sondern mais pero sino . ! ? ;",
    QUOTE: '" “ ” „ « »',
}

# Maximum distance, in words, at which a target or negation affects the focus.
_CONTEXT_WINDOW = 3
_WORD_PATTERN = r"[^\W_]+(?:'[^\W_]+)?"
_WORD_RE = re.compile(_WORD_PATTERN)
_TOKEN_RE = re.compile(rf'{_WORD_PATTERN}|[.!?;"“”„«»]')
_TOKEN_CACHE_SIZE = 200_000


def extract_words(text: str) -> list[str]:
    return _WORD_RE.findall(_normalize_text(text))


def stems_of(word: str) -> list[str]:
    """Return the wildcard prefix patterns that match `word`, in lexicon entry format."""
    return [
        word[:length] + STEM_WILDCARD for length in STEM_LENGTHS if length <= len(word)
    ]


class Lexicon(dict):
    """Token-to-tag mapping with a bounded cache. `insults` supplies tags for additional words and stems."""

    def __init__(self, insults: Mapping[str, str]):
        self._insults = insults
        self._built_in = {
            word: tag for tag, words in WORDS_BY_TAG.items() for word in words.split()
        }
        self._foci = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for entry, tag in {**insults, **self._built_in}.items():
            if _may_match(tag):
                self._foci.add_word(entry.removesuffix(STEM_WILDCARD))
        self._foci.make_automaton()

    def may_hold_focus(self, line: str) -> bool:
        """Return whether any word starts with an insult or harm verb entry. If not, no clause in the line can match."""
        for end_index, length in self._foci.iter(line):
            if end_index < length or not line[end_index - length].isalnum():
                return True
        return False

    def __missing__(self, token: str) -> str:
        if len(self) > _TOKEN_CACHE_SIZE:
            self.clear()
        tags = set(map(self._insults.get, [token, *stems_of(token)]))
        learned_tag = (
            INSULT if INSULT in tags else MILD_INSULT if MILD_INSULT in tags else WORD
        )
        return self.setdefault(token, self._built_in.get(token, learned_tag))


def match_clauses(text: str, lexicon: Lexicon) -> Iterator[frozenset[Features]]:
    """Yield the feature sets of all parses of each clause that the grammar accepts."""
    for line in filter(lexicon.may_hold_focus, _normalize_text(text).splitlines()):
        tags = "".join(map(lexicon.__getitem__, _TOKEN_RE.findall(line)))
        if not _may_match(tags):
            continue
        # Quotations can span clauses, but a quotation mark left unclosed on its line is ignored.
        if tags.count(QUOTE) % 2:
            tags = "".join(tags.rsplit(QUOTE, 1))
        open_quotes = 0
        for clause in tags.split(STOP):
            if _may_match(clause) and (
                parses := grammar().path_weights(QUOTE * open_quotes + clause)
            ):
                yield parses
            open_quotes = (open_quotes + clause.count(QUOTE)) % 2


@cache
def grammar() -> Transducer:
    return reduce(
        Transducer.then,
        [
            _insults(),
            _build_threat_transducer(),
            _build_target_transducer(),
            _build_negation_transducer(),
            _build_reported_speech_transducer(),
        ],
    )


def _insults() -> Transducer:
    """Build a transducer that optionally selects one insult as the focus and flags whether more follow.

    The state tracks whether a focus has been selected.
    """

    def transitions(has_focus: bool, tag: str) -> Iterator[Arc]:
        is_insult = tag in (INSULT, MILD_INSULT)
        yield Arc(
            INSULT if is_insult else tag,
            has_focus,
            _feature_if(REPEATED, is_insult and has_focus),
        )
        if is_insult and not has_focus:
            yield Arc(
                FOCUS,
                True,
                _feature_if("insult") | _feature_if("mild", tag == MILD_INSULT),
            )

    return Transducer.build(ALPHABET, False, transitions)


def _build_threat_transducer() -> Transducer:
    """Build a transducer that passes an existing focus through or selects a harm verb as the focus.

    The harm verb must follow an intent word, and its clause must contain a target.
    """

    def transitions(state: tuple[str, bool], tag: str) -> Iterator[Arc]:
        stage = state[0]
        has_target = state[1] or tag == TARGET
        if tag != FOCUS:
            yield Arc(
                tag,
                ("intent" if stage == "open" and tag == INTENT else stage, has_target),
            )
        elif stage != "threat":
            yield Arc(tag, ("insult", has_target))
        if tag == HARM and stage == "intent":
            yield Arc(FOCUS, ("threat", has_target), _feature_if("threat"))

    return Transducer.build(
        ALPHABET,
        ("open", False),
        transitions,
        lambda state: state[0] == "insult" or state == ("threat", True),
    )


def _build_target_transducer() -> Transducer:
    """Build a transducer that flags a focus with a target inside its context window.

    The state holds the most recent target or focus tag and the remaining window size.
    """

    def transitions(state: tuple[str, int], tag: str) -> Iterator[Arc]:
        last_tag, remaining = state
        if tag in (TARGET, FOCUS):
            yield Arc(
                tag,
                (tag, _CONTEXT_WINDOW),
                _feature_if("targeted", remaining > 0 and last_tag != tag),
            )
        else:
            yield Arc(tag, (last_tag, remaining - 1) if remaining > 1 else ("", 0))

    return Transducer.build(ALPHABET, ("", 0), transitions)


def _build_negation_transducer() -> Transducer:
    """Build a transducer that flags a focus shortly after a negation. Negation scope ends at the first insult."""

    def transitions(remaining: int, tag: str) -> Iterator[Arc]:
        next_remaining = (
            _CONTEXT_WINDOW
            if tag == NEGATOR
            else 0 if tag == INSULT else max(remaining - 1, 0)
        )
        yield Arc(
            tag, next_remaining, _feature_if("negated", tag == FOCUS and remaining > 0)
        )

    return Transducer.build(ALPHABET, 0, transitions)


def _build_reported_speech_transducer() -> Transducer:
    """Build a transducer that flags a focus inside quotation marks or after a reporting verb."""

    def transitions(state: tuple[bool, bool], tag: str) -> Iterator[Arc]:
        is_quoted, is_attributed = state
        next_state = (is_quoted != (tag == QUOTE), is_attributed or tag == REPORT)
        yield Arc(tag, next_state, _feature_if("reported", tag == FOCUS and any(state)))

    return Transducer.build(ALPHABET, (False, False), transitions)


def _feature_if(name: str, condition: bool = True) -> Features:
    return frozenset([name] if condition else [])


def _may_match(tags: str) -> bool:
    return INSULT in tags or MILD_INSULT in tags or HARM in tags


def _normalize_text(text: str) -> str:
    return text.lower().replace("’", "'")
