"""Lowercase stop word lists for several languages."""

STOP_WORDS_BY_LANGUAGE = {
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer
        er es für hat ich im in ist mit nach nicht noch nur oder sich sie sind um und vom von vor
        war werden wie wir wird zu zum zur über""",
    "en": """a about after all also an and are as at be been but by can could for from had has have
        he her his i if in into is it its more not of on or our she so than that the their there
        these they this to was we were what when which who will with would you your""",
    "es": """a al como con cuando de del el ella en entre es esta este fue ha la las le lo los más
        no o para pero por que se si sin sobre son su sus un una y ya""",
    "fr": """au aux avec ce ces cette comme dans de des du elle en est et il ils je la le les leur
        mais ne nous on ont ou par pas plus pour que qui sa se ses son sont sur un une vous à
        été""",
    "it": """a al alla anche che come con da dei del della di e gli ha i il in la le ma nel non per
        più si sono su un una è""",
    "nl": """aan als bij dat de die door een en er het hij ik in is maar met naar niet om ook op te
        van voor was zijn""",
    "pt": """a ao as com como da das de do dos e em foi mais mas na no não o os ou para por que se
        seu sua um uma é""",
}

STOP_WORDS = frozenset(" ".join(STOP_WORDS_BY_LANGUAGE.values()).split())
