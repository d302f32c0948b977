"""Seed lexicon of abusive terms in English, German, French and Spanish.

An entry is a word or phrase; a trailing `*` makes it a prefix match.
"""

# Entries grouped by weight, the probability that an occurrence is abusive.
_SEED_TERMS_BY_WEIGHT = {
    0.99: """
        asshole*, arsehole*, bitch*, cunt*, dickhead*, dumbass*, fuck*, motherfuck*, scumbag*,
        shithead*, wanker*, whore*, piece of shit, kill yourself, go die, hope you die,
        i will kill you, nobody likes you, waste of oxygen, arschloch, hurensohn, wichser,
        vollidiot, halt die fresse, connard*, connasse*, salope*, enculé*, ta gueule, gilipollas,
        cabrón, pendejo*, hijo de puta
    """,
    0.95: """
        bastard*, cretin*, douchebag*, halfwit*, idiot, idiots, imbecil*, jackass*, moron, morons,
        retard, retards, scum, slut*, subhuman*, twat*, go to hell, i hate you, screw you,
        dummkopf, trottel, abschaum, abruti*, salaud*, idiota*, estúpido*
    """,
    0.8: """
        bullshit, dumb, idiotic, jerk, loser, losers, lowlife*, moronic, pathetic, prick, shit,
        shitty, stupid, worthless, shut up, scheiße, versager, merde, ordure, mierda
    """,
    0.6: """
        clown, crap, creep, disgusting, filth, fool, freak, garbage, trash, ugly, useless, vermin
    """,
}
SEED_WEIGHTS = {
    entry.strip(): weight
    for weight, entries in _SEED_TERMS_BY_WEIGHT.items()
    for entry in entries.split(",")
}

# Allowlist of benign phrases that contain a listed term.
_ALLOWED_PHRASES_TEXT = """
    bastard file, bastard sword, circus clown, clown costume, clown fish, rodeo clown, scope creep,
    cretinism, dumb luck, dumb waiter, april fool, fool proof, freak accident, freak storm,
    garbage bag*, garbage can*, garbage collect*, garbage truck*, idiot proof, idiot savant,
    clean and jerk, jerk chicken, knee jerk, biggest loser, loser bracket, finger prick, pin prick,
    prick test, de retard, du retard, en retard, pond scum, soap scum, keep it simple stupid,
    take out the trash, trash bag*, trash bin*, trash can, trash cans, trash collect*,
    ugly duckling, vermin control
"""
ALLOWED_PHRASES = tuple(entry.strip() for entry in _ALLOWED_PHRASES_TEXT.split(","))
