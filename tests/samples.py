"""A synthetic corpus small enough to score by hand."""

TRAINING = [
    (1, "C15,CCAT", "profit rose, profit up"),
    (2, "E12,ECAT", "rates rose"),
    (3, "GCAT,GPOL", "U.S. vote"),
    (4, "M11,MCAT", "stocks up up"),
    (5, "CCAT,MCAT", "Profit stocks"),
    (6, "OTHER", "weather"),
    (7, "CCAT,MCAT", "--- !!!"),
]

TEST = [
    (101, "CCAT", "profit profit rose"),
    (102, "ECAT,MCAT", "stocks up"),
    (103, "GCAT", "U.S. TOMCAT"),
    (104, "GCAT", "zzz"),
    (105, "MCAT", "???"),
    (106, "OTHER", "rates"),
    (107, "GCAT", "rates vote"),
]

# Expected scores for CCAT, ECAT, GCAT and MCAT. Document 105 has no tokens, and document 107 is a tie.
SCORES = {
    101: [-5.138728, -9.441223, -11.743809, -12.867739],
    102: [-4.581886, -8.447972, -8.447972, -2.989877],
    103: [-9.187056, -8.447972, -6.145387, -8.878755],
    104: [-5.043921, -5.152135, -5.152135, -4.889771],
    106: [-5.043921, -2.849550, -5.152135, -4.889771],
    107: [-9.187056, -6.145387, -6.145387, -8.878755],
}
PREDICTIONS = {
    101: "CCAT",
    102: "MCAT",
    103: "GCAT",
    104: "MCAT",
    106: "ECAT",
    107: "ECAT",
}
REPORT = "Percent correct: 3/6 = 50.0%"
