"""Weighted finite-state grammar that scores a clause for insults and threats.

Words are mapped to symbols, which are rewritten and weighted by a cascade of five small transducers
composed into one. A clause's score is the total weight of the emitted ``attack`` symbols. For
example, "you are an idiot" scores twice as much as the insult alone, while a negated or reported
insult scores only a fraction.
"""

from collections.abc import Callable, Hashable, Iterable
from functools import reduce

# English, German, French and Spanish cue words, keyed by input symbol.
CUE_WORDS = {
    "intensifier": "absolute complete total utter damn fucking verdammter espèce maldito",
    "intent": "will ll shall gonna going should must werde werden vais allons va voy vamos",
    "violence": """kill murder hurt stab shoot strangle punch beat hang töten umbringen erschießen
        tuer frapper poignarder matar golpear apuñalar""",
    "violence_to_you": "matarte golpearte apuñalarte",
    "command": "go just please geh bitte",
    "death_wish": "kys verrecke stirb crève mátate muérete",
    "target": "you your bist du tu toi vous eres usted",
    "object": "dich dir euch te",
    "reflexive": "yourself yourselves",
    "negation": "not never nobody cannot nicht kein keine niemals pas jamais nunca no",
    "report": "said says wrote called quoted claimed sagte schrieb nannte dit écrit dijo llamó",
    "pause": ", but aber mais pero",
}
WORD_TO_SYMBOL = {
    word: symbol for symbol, words in CUE_WORDS.items() for word in words.split()
}
INPUT_SYMBOLS = (*CUE_WORDS, "insult", "other")
ADDRESSEE_SYMBOLS = ("target", "object", "reflexive")

# A transition: (output symbol, weight multiplier, next state).
Arc = tuple[str, float, Hashable]
# A deterministic transducer's transition function, (state, symbol) -> arc. The initial state is 0.
Transducer = Callable[[Hashable, str], Arc]


def insult(stressed: int, symbol: str) -> Arc:
    """Rewrite an insult as an attack, weighted higher after an intensifier or another insult."""
    if symbol == "insult":
        return "attack", 1.25 if stressed else 1.0, 1
    return symbol, 1.0, int(symbol == "intensifier")


def threat(state: Hashable, symbol: str) -> Arc:
    """Tag violence as ``menace`` within four words of an intent cue, or ``order`` if clause-initial."""
    intent_scope, is_statement = state or (0, False)
    output_symbol = symbol
    if symbol == "death_wish" or (intent_scope and symbol == "violence_to_you"):
        output_symbol = "threat"
    elif symbol == "violence" and (intent_scope or not is_statement):
        output_symbol = "menace" if intent_scope else "order"
    intent_scope = _advance_scope(intent_scope, symbol, "intent", 4)
    is_statement = symbol not in ("command", "pause")
    return (
        output_symbol,
        1.0,
        (intent_scope, is_statement) if intent_scope or is_statement else 0,
    )


def target(state: Hashable, symbol: str) -> Arc:
    """Double an attack's weight after a target, and score ``menace`` or ``order`` only if targeted.

    An object pronoun may precede its verb by several words, as in "te voy a matar".
    """
    target_scope, is_object, menace_scope, follows_order = state or (0, False, 0, False)
    if (
        symbol == "threat"
        or (symbol in ADDRESSEE_SYMBOLS and menace_scope)
        or (symbol == "reflexive" and follows_order)
        or (symbol == "menace" and (target_scope == 4 or is_object))
    ):
        return "attack", 3.0, 0
    weight = 2.0 if symbol == "attack" and target_scope else 1.0
    output_symbol = "target" if symbol in ADDRESSEE_SYMBOLS else symbol
    target_scope = _advance_scope(target_scope, output_symbol, "target", 4)
    is_object = symbol == "object" or (is_object and 0 < target_scope < 4)
    state = (
        target_scope,
        is_object,
        _advance_scope(menace_scope, symbol, "menace", 3),
        symbol == "order",
    )
    return output_symbol, weight, state if any(state) else 0


def negation(scope: int, symbol: str) -> Arc:
    """Down-weight the first attack within four words of a negation, and any consecutive attacks."""
    if scope and symbol == "attack":
        return symbol, 0.1, 1
    return symbol, 1.0, _advance_scope(scope, symbol, "negation", 4)


def reported_speech(reporting: int, symbol: str) -> Arc:
    """Down-weight attacks after a reporting verb, since they are attributed to another speaker."""
    weight = 0.2 if reporting and symbol == "attack" else 1.0
    return symbol, weight, int(reporting or symbol == "report")


CASCADE = (insult, threat, target, negation, reported_speech)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding ``first``'s output to ``second`` and multiplying weights."""

    def composed(state: Hashable, symbol: str) -> Arc:
        first_state, second_state = state or (0, 0)
        intermediate_symbol, first_weight, first_state = first(first_state, symbol)
        output_symbol, second_weight, second_state = second(
            second_state, intermediate_symbol
        )
        states = first_state, second_state
        return output_symbol, first_weight * second_weight, states if any(states) else 0

    return composed


def compile_grammar(
    cascade: Iterable[Transducer] = CASCADE,
) -> list[dict[str, tuple[float, int]]]:
    """Compile the cascade into a transition table over its reachable states.

    ``table[state][symbol]`` holds the attack weight and the next state.
    """
    grammar = reduce(compose, cascade)
    states, state_ids, table = [0], {0: 0}, []
    for state in states:
        arcs = {}
        for symbol in INPUT_SYMBOLS:
            output_symbol, weight, next_state = grammar(state, symbol)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs[symbol] = weight if output_symbol == "attack" else 0.0, state_ids[
                next_state
            ]
        table.append(arcs)
    return table


def _advance_scope(scope: int, symbol: str, cue_symbol: str, scope_length: int) -> int:
    """Return the number of words remaining in a cue's scope. A pause closes the scope."""
    if symbol == cue_symbol:
        return scope_length
    return 0 if symbol == "pause" else max(scope - 1, 0)
