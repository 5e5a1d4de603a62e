"""The English stop list used when cleaning article text.

It is Spark's default English list without the entries that hold an
apostrophe and without ``cannot could ought would``, plus the fragments that
splitting contractions at their apostrophe leaves behind (``didn`` from
``didn't``).  153 words; the order is that of the source list, then the
fragments.
"""

ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself "
    "she her hers herself it its itself they them their theirs themselves what which who whom "
    "this that these those am is are was were be been being have has had having do does did "
    "doing a an the and but if or because as until while of at by for with about against "
    "between into through during before after above below to from up down in out on off over "
    "under again further then once here there when where why how all any both each few more "
    "most other some such no nor not only own same so than too very s t can will just don "
    "should now "
    # contraction fragments
    "d ll m o re ve y ain aren couldn didn doesn hadn hasn haven isn ma mightn mustn needn "
    "shan shouldn wasn weren won wouldn"
).split()
