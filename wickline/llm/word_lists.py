"""Default word lists for the quality filters. Callers may pass their own."""

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that for it was on with be as by are this at from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine".split(),
    "fr": "de la le et les des en un une du que pour est qui dans par pas au sur avec".split(),
    "es": "de la que el en y los se del las por un no con su una es para al lo".split(),
}

# Abusive English terms. Several have harmless uses, so only their density is checked.
INSULTS = (
    "asshole bastard clown cretin disgusting dumbass idiot imbecile jerk loser moron pathetic "
    "scum scumbag stupid trash vermin worthless"
).split()

# Characters that are typical of markup, menus and spam rather than of prose.
SYMBOLS = "#*$%&|<>"
