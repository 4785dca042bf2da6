"""A weighted finite-state grammar for detecting abusive clauses.

Words are first mapped to classes. Five small transducers over those classes are composed into one, which scans a
clause in a single pass and emits `ATTACK` for each insult or threat. An arc's weight is a product of named factors, so
the same transducer can be scored with either hand-tuned or fitted values.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import ahocorasick

INSULT = "insult"
INTENSIFIER = "intensifier"
HARM = "harm"
INTENT = "intent"
ATTACK = "attack"
OTHER = "other"
TARGET = "you"
OBJECT = "object"
POSSESSIVE = "your"
REFLEXIVE = "yourself"
PERSON = "person"
SPEAKER = "speaker"
NEGATION = "negation"
BELIEF = "belief"
REPORT = "report"
QUOTE = "quote"
COMMA = "comma"
AND = "and"

# The closed word classes in English, German, French and Spanish. Insults are an open class and come from the model.
CLASS_WORDS = {
    HARM: "kill hurt murder stab shoot strangle punch töten umbringen erschiessen tuer frapper matar golpear",
    INTENT: "will ll shall gonna going werde werden vais allons voy vamos",
    TARGET: "you du dir tu toi tú usted eres",
    # Second-person object pronouns that precede their verb.
    OBJECT: "dich euch te vous",
    POSSESSIVE: "your yours",
    REFLEXIVE: "yourself yourselves",
    PERSON: "him her them everyone everybody family wife husband mother father children kids",
    SPEAKER: "i we ich wir je nous yo",
    INTENSIFIER: "such total utter complete absolute damn fucking verdammter espèce maldito",
    NEGATION: "not ¬ no never nobody nor nicht kein keine niemals pas jamais nunca",
    BELIEF: "think believe say saying mean glaube denke pense crois creo pienso",
    REPORT: "said says called calls wrote claimed quoted sagte nannte schrieb dit traité dijo llamó",
    QUOTE: '" “ ” „ « »',
    COMMA: ",",
    AND: "and und et y",
}
SYMBOLS = (*CLASS_WORDS, INSULT, OTHER, ATTACK)

# Default multipliers for an attack's hazard, used unless fitted from labelled data.
DEFAULT_FACTORS = {
    "threat": 0.5,
    "violence": 0.01,
    "intensified": 1.5,
    "targeted": 4.0,
    "negated": 0.03,
    "reported": 0.05,
}

# Number of following words in the scope of an intent marker or negation.
_SCOPE_WORDS = 3
# Length limits for prefixes in the lexicon. Whole-word entries may have any length.
_SHORTEST_STEM, _LONGEST_STEM = 4, 16

LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
# Skip the comma before German "dass", since it doesn't mark a pause.
_TOKEN_PATTERN = re.compile(
    rf"{LETTERS_PATTERN.pattern}|[¬{CLASS_WORDS[QUOTE].replace(' ', '')}]|,(?! dass\b)"
)
_CLAUSE_END_PATTERN = re.compile(r"[.!?;\n]| (?:but|aber|mais|pero) |\Z")
_CONTRACTED_NOT_PATTERN = re.compile(r"n['’]t\b")
_QUOTATION_PATTERN = re.compile(r'(?<!\w)["“„«][^"“”„«»\n]*["“”»]')
_WORD_TO_CLASS = {
    word: symbol for symbol, words in CLASS_WORDS.items() for word in words.split()
}

Factors = tuple[str, ...]


class Arc(NamedTuple):
    state: Hashable
    output: str
    factors: Factors = ()


class Transducer(NamedTuple):
    """A deterministic weighted transducer that starts in state 0 and emits one symbol per input symbol."""

    arcs: list[dict[str, Arc]]
    final: list[Factors]

    @classmethod
    def explore(
        cls,
        start: Hashable,
        transition: Callable[..., Arc],
        final: Callable[..., Factors] = lambda state: (),
    ) -> "Transducer":
        """Build a transducer from the states reachable from `start` via `transition(state, symbol)`."""
        states, state_ids, arcs = [start], {start: 0}, []
        while len(arcs) < len(states):
            row = {symbol: transition(states[len(arcs)], symbol) for symbol in SYMBOLS}
            for arc in row.values():
                if state_ids.setdefault(arc.state, len(states)) == len(states):
                    states.append(arc.state)
            arcs.append(
                {
                    symbol: arc._replace(state=state_ids[arc.state])
                    for symbol, arc in row.items()
                }
            )
        return cls(arcs, [final(state) for state in states])

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output into `other` and multiplies their weights."""

        def transition(state: tuple[int, int], symbol: str) -> Arc:
            first = self.arcs[state[0]][symbol]
            second = other.arcs[state[1]][first.output]
            return Arc(
                (first.state, second.state),
                second.output,
                first.factors + second.factors,
            )

        return Transducer.explore(
            (0, 0),
            transition,
            lambda state: self.final[state[0]] + other.final[state[1]],
        )

    def attacks(self, symbols: Iterable[str]) -> list[tuple[int, Factors]]:
        """Return the position of each attack in a clause, with its own factors and the clause-level factors."""
        state, matches = 0, []
        for position, symbol in enumerate(symbols):
            state, output, factors = self.arcs[state][symbol]
            if output == ATTACK:
                matches.append((position, factors))
        return [
            (position, factors + self.final[state]) for position, factors in matches
        ]


def _target_transition(addressed: bool, symbol: str) -> Arc:
    return Arc(addressed or symbol in (TARGET, OBJECT, POSSESSIVE, REFLEXIVE), symbol)


def _insult_transition(intensified: bool, symbol: str) -> Arc:
    if symbol == INSULT:
        return Arc(False, ATTACK, ("intensified",) if intensified else ())
    return Arc(symbol == INTENSIFIER, symbol)


def _threat_transition(state: tuple[int, bool, str | None], symbol: str) -> Arc:
    """Match harm verbs with a victim. Intent ("going to hurt you") or an imperative ("hurt yourself") is a threat."""
    intent_scope, has_victim, pending_harm = state
    if pending_harm and symbol in (TARGET, OBJECT, PERSON):
        return Arc((0, False, None), ATTACK, (pending_harm,))
    if pending_harm and symbol == REFLEXIVE:
        return Arc(
            (0, False, None),
            ATTACK,
            ("violence" if pending_harm == "threat" else "threat",),
        )
    if symbol == HARM:
        harm_type = "threat" if intent_scope else "violence"
        return (
            Arc((0, False, None), ATTACK, (harm_type,))
            if has_victim
            else Arc((0, False, harm_type), symbol)
        )
    if symbol == COMMA:
        return Arc((0, False, None), symbol)
    intent_scope = _SCOPE_WORDS if symbol == INTENT else max(intent_scope - 1, 0)
    return Arc(
        (
            intent_scope,
            has_victim or symbol == OBJECT,
            pending_harm if symbol == POSSESSIVE else None,
        ),
        symbol,
    )


def _negation_transition(state: tuple[int, bool, bool], symbol: str) -> Arc:
    """Track negation scope: a few unclassified words or until "you"; up to a comma for belief verbs ("don't think")."""
    negation_scope, belief_negated, after_belief = state
    if symbol == COMMA:
        return Arc((0, False, False), symbol)
    factors = (
        ("negated",) if symbol == ATTACK and (negation_scope or belief_negated) else ()
    )
    belief_negated |= (symbol == BELIEF and negation_scope > 0) or (
        symbol == NEGATION and after_belief
    )
    negation_scope = {
        NEGATION: _SCOPE_WORDS,
        TARGET: 0,
        AND: 0,
        OTHER: max(negation_scope - 1, 0),
    }.get(symbol, negation_scope)
    return Arc(
        (negation_scope, belief_negated and symbol != AND, symbol == BELIEF),
        symbol,
        factors,
    )


def _reported_speech_transition(state: tuple[bool, bool, str], symbol: str) -> Arc:
    """Track reported speech, which ends at a comma or a return to the first person ("and I")."""
    reported, quoted, previous = state
    factors = ("reported",) if symbol == ATTACK and (reported or quoted) else ()
    if symbol == REPORT:
        reported = previous != SPEAKER
    elif (symbol == COMMA and previous != REPORT) or (
        symbol == SPEAKER and previous == AND
    ):
        reported = False
    context_symbol = symbol if symbol in (SPEAKER, REPORT, AND) else OTHER
    return Arc((reported, quoted != (symbol == QUOTE), context_symbol), symbol, factors)


CASCADE = (
    Transducer.explore(
        False, _target_transition, lambda addressed: ("targeted",) if addressed else ()
    ),
    Transducer.explore(False, _insult_transition),
    Transducer.explore((0, False, None), _threat_transition),
    Transducer.explore((0, False, False), _negation_transition),
    Transducer.explore((False, False, OTHER), _reported_speech_transition),
)
GRAMMAR = reduce(Transducer.compose, CASCADE)


class Attack(NamedTuple):
    """A grammar match. `stem` is the lexicon entry for an insult, or None for a threat."""

    clause: str
    stem: str | None
    factors: Factors


def candidate_stems(word: str) -> list[str]:
    """Return a word's possible lexicon entries, longest first: the word with a trailing space, then its prefixes."""
    lengths = range(min(len(word) - 1, _LONGEST_STEM), _SHORTEST_STEM - 1, -1)
    return [f"{word} ", *(word[:length] for length in lengths)]


class ClauseParser:
    """Detects attacks in text using a lexicon of insult stems."""

    def __init__(self, stems: Iterable[str]):
        self._stems = frozenset(stems)
        self._triggers = ahocorasick.Automaton()
        for trigger in {
            *(stem.strip() for stem in self._stems),
            *CLASS_WORDS[HARM].split(),
        }:
            self._triggers.add_word(trigger, len(trigger))
        self._triggers.make_automaton()

    def parse(self, text: str) -> Iterator[Attack]:
        """Yield the attacks in `text`. Clauses with no insult or harm verb can't match and are skipped.

        Quotation marks count only when paired within a line. A quotation may span several clauses.
        """
        text = text.casefold()
        if not self._has_trigger(text):
            return
        quote_offsets = [
            pos
            for quotation in _QUOTATION_PATTERN.finditer(text)
            for pos in (quotation.start(), quotation.end() - 1)
        ]
        start = 0
        for delimiter in _CLAUSE_END_PATTERN.finditer(text):
            if self._has_trigger(clause := text[start : delimiter.start()]):
                first, last = bisect_left(quote_offsets, start), bisect_left(
                    quote_offsets, delimiter.start()
                )
                yield from self._attacks(
                    clause,
                    {pos - start for pos in quote_offsets[first:last]},
                    quoted=first % 2 == 1,
                )
            start = delimiter.end()

    def _attacks(
        self, clause: str, quote_offsets: set[int], quoted: bool
    ) -> Iterator[Attack]:
        tokens = _TOKEN_PATTERN.finditer(_CONTRACTED_NOT_PATTERN.sub(" ¬ ", clause))
        words = ['"'] * quoted
        words += [
            token[0]
            for token in tokens
            if _WORD_TO_CLASS.get(token[0]) != QUOTE or token.start() in quote_offsets
        ]
        stems = [None if word in _WORD_TO_CLASS else self._stem(word) for word in words]
        symbols = (
            INSULT if stem else _WORD_TO_CLASS.get(word, OTHER)
            for word, stem in zip(words, stems, strict=True)
        )
        for position, factors in GRAMMAR.attacks(symbols):
            yield Attack(clause, stems[position], factors)

    def _has_trigger(self, text: str) -> bool:
        return any(
            end < length or not text[end - length].isalpha()
            for end, length in self._triggers.iter(text)
        )

    def _stem(self, word: str) -> str | None:
        return next(
            (stem for stem in candidate_stems(word) if stem in self._stems), None
        )
