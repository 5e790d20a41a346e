"""Beat-annotation symbol tables (the standard single-character beat codes).

These values must stay exactly as written: they decide labels, flags and rule
matches downstream.
"""

from __future__ import annotations

# Long label of each annotation symbol, as carried in device messages.
LONG_LABELS: dict[str, str] = {
    "N": "Normal beat",
    "L": "Left bundle branch block beat",
    "R": "Right bundle branch block beat",
    "A": "Atrial premature beat",
    "a": "Aberrated atrial premature beat",
    "J": "Nodal (junctional) premature beat",
    "S": "Supraventricular premature beat",
    "V": "Premature ventricular contraction",
    "F": "Fusion of ventricular and normal beat",
    "e": "Atrial escape beat",
    "j": "Nodal (junctional) escape beat",
    "E": "Ventricular escape beat",
    "/": "Paced beat",
    "f": "Fusion of paced and normal beat",
    "Q": "Unclassifiable beat",
    "~": "Signal quality change",
}

# Short label of each symbol, used by exploration charts; other symbols label themselves.
SHORT_LABELS: dict[str, str] = {
    "N": "Normal",
    "L": "LBBB",
    "R": "RBBB",
    "A": "Atrial premature",
    "V": "Ventricular premature",
    "F": "Fusion",
    "/": "Paced",
    "~": "Signal quality",
    "Q": "Unclassifiable",
    "f": "Fusion paced",
    "!": "Ventricular flutter",
}

# Symbols a device flags as arrhythmic (is_arrhythmia).
ARRHYTHMIA_SYMBOLS: tuple[str, ...] = ("V", "E", "F", "A", "a", "J", "S", "e", "j")

# Symbols that fire the ventricular and the atrial ectopy rules.
VENTRICULAR_SYMBOLS: tuple[str, ...] = ("V", "E", "F")
ATRIAL_SYMBOLS: tuple[str, ...] = ("A", "a", "J", "S", "j")

# Symbols that mark a heartbeat; other marks note rhythm, noise or signal quality.
BEAT_SYMBOLS: tuple[str, ...] = ("N", "L", "R", "A", "a", "J", "S", "V", "F", "e", "j", "E", "/", "f", "Q")

# Symbols the exploration heart-rate series counts as beats.
EXPLORATION_BEAT_SYMBOLS: tuple[str, ...] = ("N", "L", "R", "A", "V", "F", "J")

# Annotation type codes of the binary annotation format and their symbols;
# any other code decodes as "?".
ANNOTATION_CODES: dict[int, str] = {
    1: "N",
    2: "L",
    3: "R",
    4: "a",
    5: "V",
    6: "F",
    7: "J",
    8: "A",
    9: "S",
    10: "E",
    11: "j",
    12: "/",
    13: "Q",
    14: "~",
    16: "|",
    22: '"',
    28: "+",
    31: "!",
    34: "e",
    38: "f",
}
ANNOTATION_END_CODE = 0
ANNOTATION_SKIP_CODE = 59
UNKNOWN_ANNOTATION_SYMBOL = "?"

# Plot marker class of a symbol in signal views; anything else is "normal".
MARKER_CLASSES: dict[str, str] = {"V": "ventricular", "A": "atrial"}

SEVERITY_ORDER: tuple[str, ...] = ("Low", "Medium", "High", "Critical")
