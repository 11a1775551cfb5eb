"""A grammar of verbal attacks, composed from five small weighted finite-state transducers over word classes."""

from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

# Input symbols: word and punctuation classes.
SYMBOLS = range(13)
(
    WORD,
    INSULT,
    VIOLENCE,
    INTENT,
    INTENSIFIER,
    TARGET,
    SPEAKER,
    NEGATOR,
    REPORT,
    QUOTE,
    PAUSE,
    STOP,
    LINE_END,
) = SYMBOLS

# Output-only symbols: an insult or threat, and the end of a clause containing a targeted attack.
ATTACK, AIMED_STOP = range(len(SYMBOLS), len(SYMBOLS) + 2)

# The words in each class in English, German, French and Spanish. Additional insults are learned from labels.
WORDS_BY_SYMBOL = {
    INSULT: """asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiots imbecile jerk loser losers
        moron morons pathetic scum scumbag stupid trash vermin worthless
        abschaum arschloch depp dummkopf trottel versager vollidiot
        abruti connard crétin imbécile minable ordure salaud
        cabrón escoria estúpido gilipollas idiota imbécil pendejo""",
    VIOLENCE: """beat hurt kill murder punch shoot stab strangle
        erschießen töten umbringen verprügeln frapper tabasser tuer apuñalar golpear matar""",
    INTENT: "going gonna i'll shall we'll will werde werden allons vais vamos voy",
    INTENSIFIER: "absolute complete damn fucking such total utter verdammter espèce sale maldito",
    TARGET: "he he's her him she she's them they they're you you're your yourself dich dir euch toi tu vous eres tú",
    SPEAKER: "i i've we we've ich wir j'ai je yo",
    NEGATOR: "aren't don't isn't never not wasn't won't wouldn't kein keine nicht nie jamais pas no nunca",
    REPORT: "called claimed quoted said says shouted told wrote nannte sagte schrieb dit écrit dijo escribió llamó",
    QUOTE: '" “ ” „ « »',
    PAUSE: ",",
    STOP: ". ! ? ;",
}

# Number of tokens for which an intent, negation or target stays in scope.
_CONTEXT_WINDOW = 4

# Context multipliers applied to an attack's weight.
_INTENSIFIED = 1.5
_WITHOUT_INTENT = 0.2
_NEGATED = 0.2
_REPORTED = 0.25
_AIMED = 2.5

_CLAUSE_TERMINATORS = STOP, LINE_END

Arc = tuple[Hashable, int, float]


class Transducer(NamedTuple):
    """A deterministic weighted transducer. ``arc`` maps a state and input symbol to (next state, output, weight)."""

    start: Hashable
    arc: Callable[[Hashable, int], Arc]


class Clause(NamedTuple):
    """A matched clause: its token span, whether it targets a person, and each attack's position and weight."""

    start: int
    end: int
    aimed: bool
    attacks: list[tuple[int, float]]

    @property
    def excused(self) -> bool:
        """Whether every attack is mitigated by negation, reported speech or lack of intent."""
        return all(factor < (_AIMED if self.aimed else 1) for _, factor in self.attacks)

    def divided_by(self, divisor: float) -> "Clause":
        return self._replace(
            attacks=[(position, factor / divisor) for position, factor in self.attacks]
        )


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second`` and multiplying their weights."""

    def transition(state: tuple[Hashable, Hashable], symbol: int) -> Arc:
        first_state, first_output, first_weight = first.arc(state[0], symbol)
        second_state, output, second_weight = second.arc(state[1], first_output)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), transition)


def build_transition_table(transducer: Transducer) -> list[list[Arc]]:
    """Return the arcs of all reachable states, indexed by state ID and symbol. The start state has ID 0."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    for state in states:
        arcs = [transducer.arc(state, symbol) for symbol in SYMBOLS]
        for next_state, _, _ in arcs:
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
        table.append(
            [
                (state_ids[next_state], output, weight)
                for next_state, output, weight in arcs
            ]
        )
    return table


def build_attack_grammar() -> list[list[Arc]]:
    """Compose the grammar's transducers and return the transition table."""
    transducers = (
        Transducer(False, _insult_transition),
        Transducer(0, _threat_transition),
        Transducer((0, False), _negation_transition),
        Transducer((False, False, False), _reported_speech_transition),
        Transducer((0, 0, False), _target_transition),
    )
    return build_transition_table(reduce(compose, transducers))


def find_attack_clauses(
    transition_table: list[list[Arc]], symbols: Sequence[int]
) -> Iterator[Clause]:
    """Run the transducer over a text's symbols and yield the clauses that contain an attack."""
    state, start, attacks = 0, 0, []
    for position, symbol in enumerate([*symbols, LINE_END]):
        state, output, weight = transition_table[state][symbol]
        if output == ATTACK:
            attacks.append((position, weight))
        elif symbol in _CLAUSE_TERMINATORS:
            if attacks:
                yield Clause(
                    start,
                    position,
                    output == AIMED_STOP,
                    [(index, factor * weight) for index, factor in attacks],
                )
            start, attacks = position + 1, []


def _update_trigger_countdown(remaining: int, symbol: int, trigger: int) -> int:
    """Return the number of tokens remaining in a trigger's scope, resetting to 0 at the end of a clause."""
    if symbol == trigger:
        return _CONTEXT_WINDOW
    return 0 if symbol in _CLAUSE_TERMINATORS else max(remaining - 1, 0)


def _insult_transition(intensified: bool, symbol: int) -> Arc:
    if symbol == INSULT:
        return False, ATTACK, _INTENSIFIED if intensified else 1.0
    return symbol == INTENSIFIER, symbol, 1.0


def _threat_transition(intent: int, symbol: int) -> Arc:
    next_state = _update_trigger_countdown(intent, symbol, INTENT)
    if symbol == VIOLENCE:
        return next_state, ATTACK, 1.0 if intent else _WITHOUT_INTENT
    return next_state, symbol, 1.0


def _negation_transition(state: tuple[int, bool], symbol: int) -> Arc:
    """Track negation scope, which spans a list of attacks until a target appears. A comma outside the list ends it."""
    negation_countdown, in_attack_list = state
    if negation_countdown and symbol == ATTACK:
        return (_CONTEXT_WINDOW, True), symbol, _NEGATED
    if symbol == PAUSE:
        return (
            (negation_countdown if in_attack_list else 0, in_attack_list),
            symbol,
            1.0,
        )
    return (
        (
            (
                0
                if in_attack_list and symbol == TARGET
                else _update_trigger_countdown(negation_countdown, symbol, NEGATOR)
            ),
            False,
        ),
        symbol,
        1.0,
    )


def _reported_speech_transition(state: tuple[bool, bool, bool], symbol: int) -> Arc:
    """Down-weight attacks in reported or quoted speech.

    A reporting verb applies until the end of its clause, and a quotation until its closing mark or the end of the
    line. First-person reports such as "I said" do not count as reported speech.
    """
    after_speaker, is_reported, is_quoted = state
    next_state = (
        symbol == SPEAKER,
        (symbol == REPORT and not after_speaker)
        or (is_reported and symbol not in _CLAUSE_TERMINATORS),
        symbol != LINE_END and is_quoted != (symbol == QUOTE),
    )
    return (
        next_state,
        symbol,
        _REPORTED if symbol == ATTACK and (is_reported or is_quoted) else 1.0,
    )


def _target_transition(state: tuple[int, int, bool], symbol: int) -> Arc:
    """Mark a clause as targeted if a person is mentioned within the context window before or after an attack."""
    target_countdown, attack_countdown, is_targeted = state
    if symbol in _CLAUSE_TERMINATORS:
        return (
            ((0, 0, False), AIMED_STOP, _AIMED)
            if is_targeted
            else ((0, 0, False), symbol, 1.0)
        )
    if (
        is_targeted
        or (target_countdown and symbol == ATTACK)
        or (attack_countdown and symbol == TARGET)
    ):
        return (0, 0, True), symbol, 1.0
    return (
        (
            _update_trigger_countdown(target_countdown, symbol, TARGET),
            _update_trigger_countdown(attack_countdown, symbol, ATTACK),
            False,
        ),
        symbol,
        1.0,
    )
