"""The most common function words in English, French, German and Spanish."""

ENGLISH = """a after an and are as at be but by each for from has have how i if in is it not of on or that the then
    there they this to was we were what when where which who why with you"""
FRENCH = "au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une"
GERMAN = (
    "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu"
)
SPANISH = "al con de del el en es la las lo los no para por que se su un una y"

FUNCTION_WORDS = sorted(
    {
        word
        for language in (ENGLISH, FRENCH, GERMAN, SPANISH)
        for word in language.split()
    }
)
