"""Rule dictionaries used to tag postings, profiles and messages.

Every keyword test is a substring test on lower-cased text with no word
boundaries; in ordered rule lists the first matching rule wins.  The values
are plain data so a caller can pass a modified copy to any tagging function.
"""

from __future__ import annotations

# The fixed skill dictionary, in the order skills are reported.
SKILLS: tuple[str, ...] = (
    "Python", "Java", "JavaScript", "React", "Node.js", "Angular", "Vue.js", "Django", "Flask",
    "Spring Boot", "AWS", "Azure", "Docker", "Kubernetes", "SQL", "MongoDB", "PostgreSQL",
    "Machine Learning", "AI", "Data Science", "DevOps", "CI/CD", "Git", "REST API",
    "Microservices", "Agile", "Scrum", "HTML", "CSS", "TypeScript", "C++", "C#", ".NET", "PHP",
    "Ruby", "Go", "Rust", "Swift", "Kotlin", "TensorFlow", "PyTorch", "Spark", "Hadoop",
    "Tableau", "Power BI",
)

# At most this many dictionary skills are kept per posting.
MAX_SKILLS = 10

# Title keywords and the skills assumed when the dictionary finds nothing.
SKILL_FALLBACKS: tuple[tuple[tuple[str, ...], tuple[str, ...]], ...] = (
    (("software", "developer"), ("Python", "JavaScript", "SQL")),
    (("data",), ("Python", "SQL", "Data Science")),
)

# Experience bands: (field, keywords, band), tested in order; the default is last.
EXPERIENCE_RULES: tuple[tuple[str, tuple[str, ...], str], ...] = (
    ("title", ("senior", "lead", "principal"), "5-10 years"),
    ("title", ("junior", "entry", "fresher"), "0-2 years"),
    ("title", ("mid", "intermediate"), "2-5 years"),
    ("description", ("5+", "minimum 5"), "5-10 years"),
    ("description", ("3+", "minimum 3"), "2-5 years"),
)
DEFAULT_EXPERIENCE = "0-2 years"

# City rules on the lower-cased raw location, in order.  Null is Unknown and
# no match is Other.
CITY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Mumbai", ("mumbai", "powai", "goregaon", "andheri", "charni", "prabhadevi", "trombay",
                "nana peth")),
    ("Bangalore", ("bangalore", "madivala", "muthusandra", "banasavangee")),
    ("Hyderabad", ("hyderabad", "kyasaram")),
    ("Pune", ("pune", "baner", "vadgaon", "hadapsar", "warje")),
    ("Chennai", ("chennai", "injambakkam", "chintadripet", "ttti taramani", "egmore",
                 "gopalapuram")),
    ("Delhi", ("delhi", "chandni chowk", "timarpur", "jeevan park", "lajpat nagar",
               "sarita vihar", "sansad marg")),
    ("Remote", ("remote",)),
    ("India", ("india",)),
)
UNKNOWN_CITY = "Unknown"
OTHER_CITY = "Other"
REMOTE_CITY = "Remote"
# Every value the city rules can produce.
ALL_CITIES: tuple[str, ...] = tuple(c for c, _ in CITY_RULES) + (OTHER_CITY, UNKNOWN_CITY)

# Role rules on lower-cased "title skills", in order.  Each rule is
# (label, any-of keywords, keywords that must be absent, test the clean title only).
ROLE_RULES: tuple[tuple[str, tuple[str, ...], tuple[str, ...], bool], ...] = (
    ("Data Scientist", ("data scientist",), (), False),
    ("Data Engineer", ("data engineer",), (), False),
    ("Data Analyst", ("data analyst",), (), False),
    ("ML Engineer", ("machine learning", "ml engineer"), (), False),
    ("Full Stack Developer", ("full stack", "fullstack"), (), False),
    ("Backend Developer", ("backend", "back-end", "back end"), (), False),
    ("Frontend Developer", ("frontend", "front-end", "front end"), (), False),
    ("DevOps Engineer", ("devops",), (), False),
    ("Site Reliability Engineer", ("site reliability", "sre"), (), False),
    ("QA Engineer", ("qa", "test", "quality assurance"), (), False),
    ("Java Developer", ("java",), ("javascript",), False),
    ("Java Developer", ("javaee", "j2ee"), (), False),
    ("Python Developer", ("python", "django", "flask"), (), False),
    ("React Native Developer", ("react native",), (), False),
    ("React Developer", ("react",), (), False),
    ("Angular Developer", ("angular",), (), False),
    ("Vue Developer", ("vue",), (), False),
    ("Node.js Developer", ("node",), (), False),
    (".NET Developer", (".net", "dotnet", "c#"), (), False),
    ("PHP Developer", ("php", "laravel"), (), False),
    ("Ruby Developer", ("ruby", "rails"), (), False),
    ("Go Developer", ("golang", "go developer"), (), False),
    ("Rust Developer", ("rust",), (), False),
    ("Flutter Developer", ("flutter", "dart"), (), False),
    ("Android Developer", ("android", "kotlin"), (), False),
    ("iOS Developer", ("ios", "swift", "objective-c"), (), False),
    ("Mobile Developer", ("mobile",), (), False),
    ("MERN Stack Developer", ("mern",), (), False),
    ("MEAN Stack Developer", ("mean",), (), False),
    ("Cloud Engineer", ("cloud", "aws", "azure", "gcp"), (), False),
    ("Embedded Engineer", ("embedded", "firmware"), (), False),
    ("Security Engineer", ("security",), (), False),
    ("Solutions Architect", ("architect",), (), False),
    ("Engineering Manager", ("engineering manager", "development manager"), (), False),
    ("Technical Lead", ("tech lead", "technical lead", "team lead"), (), False),
    ("UI/UX Developer", ("ui", "ux", "designer"), (), False),
    ("Web Developer", ("web",), (), False),
    ("Software Engineer", ("software engineer", "software developer"), (), True),
    ("Software Engineer", ("programmer",), (), False),
)
# One leading seniority word and one trailing grade are removed from a title
# before it is used as a fallback role label.
SENIORITY_PREFIX = r"^(senior|lead|staff|principal|sr\.|junior|associate|entry level|mid level)\s+"
GRADE_SUFFIX = r"\s+(i{1,3}|iv|[1-4]|a|b)$"
ROLE_FALLBACK_WORDS = 4

# Chat intents, in order; no match is "general".
INTENT_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("salary_info", ("salary", "pay", "compensation", "ctc", "package")),
    ("skill_trends", ("skills", "skill", "trending", "in-demand", "learn")),
    ("company_info", ("company", "companies", "hiring", "employer")),
    ("role_info", ("role", "job", "position", "career", "transition")),
    ("location_info", ("location", "city", "bangalore", "hyderabad", "mumbai", "delhi", "pune")),
    ("greeting", ("hello", "hi", "hey")),
)
DEFAULT_INTENT = "general"

# Learning resource for a missing skill that has no course entry.
DEFAULT_RESOURCE = "Search on Udemy, Coursera, or YouTube"

# Profile defaults applied to missing fields of a recommendation request.
DEFAULT_PROFILE_ROLE = "Software Engineer"
DEFAULT_PROFILE_EXPERIENCE = "0-2 years"
DEFAULT_PROFILE_LOCATION = "Bangalore"
DEFAULT_TOP_N = 10
MAX_TOP_N = 25
# Profile locations that mean "every city".
ANY_LOCATIONS: tuple[str, ...] = ("", "any", "all locations")

# Recommendation blend weights: text, experience, location.
TEXT_WEIGHT, EXPERIENCE_WEIGHT, LOCATION_WEIGHT = 0.7, 0.2, 0.1
VOCABULARY_SIZE = 500
RECENT_DAYS = 30
RETENTION_DAYS = 90

# The English stop-word list used by the text index (318 words).
STOP_WORDS: tuple[str, ...] = tuple("""
a about above across after afterwards again against all almost alone along already also although
always am among amongst amoungst amount an and another any anyhow anyone anything anyway anywhere
are around as at back be became because become becomes becoming been before beforehand behind being
below beside besides between beyond bill both bottom but by call can cannot cant co con could
couldnt cry de describe detail do done down due during each eg eight either eleven else elsewhere
empty enough etc even ever every everyone everything everywhere except few fifteen fifty fill find
fire first five for former formerly forty found four from front full further get give go had has
hasnt have he hence her here hereafter hereby herein hereupon hers herself him himself his how
however hundred i ie if in inc indeed interest into is it its itself keep last latter latterly least
less ltd made many may me meanwhile might mill mine more moreover most mostly move much must my
myself name namely neither never nevertheless next nine no nobody none noone nor not nothing now
nowhere of off often on once one only onto or other others otherwise our ours ourselves out over own
part per perhaps please put rather re same see seem seemed seeming seems serious several she should
show side since sincere six sixty so some somehow someone something sometime sometimes somewhere
still such system take ten than that the their them themselves then thence there thereafter thereby
therefore therein thereupon these they thick thin third this those though three through throughout
thru thus to together too top toward towards twelve twenty two un under until up upon us very via
was we well were what whatever when whence whenever where whereafter whereas whereby wherein
whereupon wherever whether which while whither who whoever whole whom whose why will with within
without would yet you your yours yourself yourselves
""".split())
