"""Word lists for detecting personal names and inferring their gender."""

# Common given names by gender, one list per script: Latin, Cyrillic and Greek.
GIVEN_NAMES = {
    "female_name": (
        """alice amanda anna barbara camille carmen catherine charlotte claudia elena elizabeth
        emily emma fatima hannah isabel jane jennifer jessica julia karen laura linda lisa lucia
        margaret maria marie mary monika nicole olivia patricia priya sabine sarah sofia sophie
        susan ursula""".split(),
        "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
        "αικατερίνη βασιλική ελένη μαρία σοφία".split(),
    ),
    "male_name": (
        """ahmed andrew anthony antonio carlos charles christopher daniel david edward françois
        george hans henry jacques james javier john jorge josé joseph juan jürgen klaus luis
        matthew michael miguel mohammed nicolas paul peter pierre rahul richard robert stefan
        steven thomas william""".split(),
        "александр алексей андрей владимир дмитрий иван михаил николай павел сергей".split(),
        "γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος".split(),
    ),
}

# Honorifics that precede a name.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

# Surname suffixes that indicate gender.
GENDERED_ENDINGS = "dóttir ová ska ski son ева ев ина ин ова ов ская ский ος ου".split()
