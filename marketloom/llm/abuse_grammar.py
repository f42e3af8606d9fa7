"""A grammar for detecting abusive clauses, composed of five weighted finite-state transducers.

Weights multiply along a path, and a clause's score is the weight of its best path. Each path selects the
abusive word, which the transducers weight by category and by whether it is targeted, negated or reported speech.
"""

from collections.abc import Callable, Hashable, Iterable, Mapping
from functools import reduce
from typing import NamedTuple

# Input symbols that words map to.
OTHER = "other"
INSULT = "insult"
PEJORATIVE = "pejorative"
VIOLENCE = "violence"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
PAUSE = "pause"
# Output symbols of the insult and threat transducers, and their weights when there is no target.
NAME_CALLING = "name_calling"
SCORN = "scorn"
THREAT = "threat"
UNTARGETED_WEIGHTS = {NAME_CALLING: 0.32, SCORN: 0.05, THREAT: 0.05}
# Number of tokens in the scope of a cue such as "not" or "you".
CUE_SCOPE_TOKENS = 4

# Seed words for each symbol, in English, French, German and Spanish.
SEED_WORDS = {
    INSULT: "idiot idiots moron morons imbecile scum loser losers bastard crétin connard dummkopf idiota imbécil",
    PEJORATIVE: "stupid dumb ugly pathetic worthless useless disgusting trash garbage clown pig stupide dumm estúpido",
    VIOLENCE: "kill hurt stab shoot strangle murder punch tuer frapper töten umbringen matar matarte",
    INTENT: "will i'll we'll gonna going should vais werde voy",
    TARGET: "you you're your yourself him her them he's she's they're tu toi te vous dich dir bist eres usted",
    NEGATION: "not no never isn't aren't wasn't don't won't wouldn't nobody pas jamais nicht kein keine nie nunca",
    REPORT: "said says called calls wrote told claimed shouted dit sagte nannte dijo llamó",
    QUOTE: '" “ ” « »',
    PAUSE: ", : but mais aber pero",
}


class Transducer(NamedTuple):
    """A weighted finite-state transducer.

    ``arc(state, symbol)`` returns the next state, output symbol and weight. ``final(state)`` returns the final weight.
    """

    start: Hashable
    arc: Callable[[Hashable, str], tuple[Hashable, str, float]]
    final: Callable[[Hashable], float] = lambda state: 1.0


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def arc(state, symbol):
        first_state, intermediate_symbol, first_weight = first.arc(state[0], symbol)
        second_state, output_symbol, second_weight = second.arc(
            state[1], intermediate_symbol
        )
        return (first_state, second_state), output_symbol, first_weight * second_weight

    return Transducer(
        (first.start, second.start),
        arc,
        lambda state: first.final(state[0]) * second.final(state[1]),
    )


def _update_scope(left: int, symbol: str, cue: str) -> int:
    return CUE_SCOPE_TOKENS if symbol == cue else max(left - 1, 0)


def _insult_arc(state, symbol):
    return state, {INSULT: NAME_CALLING, PEJORATIVE: SCORN}.get(symbol, symbol), 1.0


def _threat_arc(left, symbol):
    if symbol == VIOLENCE:
        return 0, THREAT, 1.0 if left else 0.25
    return _update_scope(left, symbol, INTENT), symbol, 1.0


def _negation_arc(left, symbol):
    weight = 0.05 if left and symbol in UNTARGETED_WEIGHTS else 1.0
    return (
        0 if symbol == PAUSE else _update_scope(left, symbol, NEGATION),
        symbol,
        weight,
    )


def _reported_arc(state, symbol):
    after_reporting_verb, in_quotes = state
    weight = (
        0.1
        if (after_reporting_verb or in_quotes) and symbol in UNTARGETED_WEIGHTS
        else 1.0
    )
    return (
        (after_reporting_verb or symbol == REPORT, in_quotes != (symbol == QUOTE)),
        symbol,
        weight,
    )


def _target_arc(state, symbol):
    """Track whether the abuse has a target.

    ``status`` is None before any abuse, the abuse category while untargeted, and TARGET once a target is found.
    Multiple insults, as in "idiot loser", count as targeted.
    """
    status, scope_left = state
    if symbol == status == NAME_CALLING:
        return (TARGET, 0), symbol, 1.0
    if symbol in UNTARGETED_WEIGHTS:
        return (
            (TARGET, 0) if scope_left else (symbol, CUE_SCOPE_TOKENS),
            symbol,
            float(status is None),
        )
    if status is None:
        return (None, _update_scope(scope_left, symbol, TARGET)), symbol, 1.0
    return (
        (
            (TARGET, 0)
            if scope_left and symbol == TARGET
            else (status, max(scope_left - 1, 0))
        ),
        symbol,
        1.0,
    )


TRANSDUCERS = (
    Transducer(0, _insult_arc),
    Transducer(0, _threat_arc),
    Transducer(
        (None, 0),
        _target_arc,
        lambda state: {**UNTARGETED_WEIGHTS, TARGET: 1.0, None: 0.0}[state[0]],
    ),
    Transducer(0, _negation_arc),
    Transducer((False, False), _reported_arc),
)


class Grammar:
    """The composition of ``transducers``, compiled into a transition table over the reachable states."""

    def __init__(self, transducers: Iterable[Transducer] = TRANSDUCERS):
        fst = reduce(compose, transducers)
        states = [fst.start]
        state_ids = {fst.start: 0}
        self._arcs = {}
        for state in states:
            for symbol in (OTHER, *SEED_WORDS):
                next_state, output_symbol, weight = fst.arc(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                self._arcs[state_ids[state], symbol] = (
                    state_ids[next_state],
                    output_symbol if output_symbol in UNTARGETED_WEIGHTS else "",
                    weight,
                )
        self._finals = [fst.final(state) for state in states]

    def best_path(self, clause: Iterable[Mapping[str, float]]) -> tuple[float, str]:
        """Return the weight and abuse category of the best (Viterbi) path, given each word's symbol weights."""
        paths = {0: (1.0, "")}
        for symbol_weights in clause:
            next_paths = {}
            for state, (weight, category) in paths.items():
                for symbol, word_weight in symbol_weights.items():
                    next_state, arc_category, arc_weight = self._arcs[state, symbol]
                    path = (weight * word_weight * arc_weight, category or arc_category)
                    if path[0] and path > next_paths.get(next_state, ()):
                        next_paths[next_state] = path
            paths = next_paths
        return max(
            (
                (weight * self._finals[state], category)
                for state, (weight, category) in paths.items()
            ),
            default=(0.0, ""),
        )
