"""Fixed texts of the honeypot's log format and dialogue.

These values are part of the log format the honeypot writes and of the rules
its dialogue follows, so they must match it exactly.
"""

# Port logs are named after the listening port; other files in a log
# folder (such as the main service log) never hold events.
PORT_LOG_NAME = r"^honeypot_port_[0-9]+\.log$"
PORT_FROM_FILE_NAME = r"^honeypot_port_([0-9]+)\.log$"

# A header line holds a bracketed run of digits, dashes, spaces and colons.
# The first such bracket decides: it must hold a valid yyyy-M-d H:m:s time.
TIME_BRACKET = r"\[([0-9 :-]+)\]"
TIME_BRACKET_AT_START = r"^\[([0-9 :-]+)\]"
TIME_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"

# Event tags, in the order the importer tests them.
TAG_CONNECTION = "[NEW CONNECTION]"
TAG_LOGIN = "[LOGIN ATTEMPT]"
TAG_PASSWORD = "[PASSWORD ATTEMPT]"
TAG_SHELL = "[SHELL COMMAND]"
EVENT_TAGS = [
    ("CONNECTION", TAG_CONNECTION),
    ("LOGIN", TAG_LOGIN),
    ("PASSWORD", TAG_PASSWORD),
    ("SHELL", TAG_SHELL),
]

# Event patterns (Java regex). The endpoint is ip:client_port written with
# ASCII digits, dots and colons. Name and domain end before " |"; the
# country runs to the next "|" and so keeps its trailing space.
ENDPOINT = r"([0-9.:]+)"
CONNECTION_PATTERN = (
    r"\[NEW CONNECTION\]: Port: ([0-9]+) IP: ([0-9.:]+) \| "
    r"Name: ([^|]+) \| Domain: ([^|]+) \| Country: ([^|]+)"
)
LOGIN_PATTERN = r"\[LOGIN ATTEMPT\] From ([0-9.:]+) \| User: ([^\n]+)"
PASSWORD_PATTERN = r"\[PASSWORD ATTEMPT\] From ([0-9.:]+) \| Password: ([^\n]+)"
SHELL_PATTERN = r"(?s)\[SHELL COMMAND\] From ([0-9.:]+) \| Command: (.+)"

# Stricter forms used by the clean import: the tag must directly follow the
# header's time bracket and one space, and payloads keep all their lines.
CLEAN_PREFIX = r"^\[[0-9 :-]+\] "
CLEAN_CONNECTION_PATTERN = r"(?s)^\[[0-9 :-]+\] \[NEW CONNECTION\]: Port: ([0-9]+) IP: ([0-9.:]+) \| (.*)"
CLEAN_GEO_PATTERN = r"^Name: ([^|\n]+) \| Domain: ([^|\n]+) \| Country: ([^|\n]+)"
CLEAN_LOGIN_PATTERN = r"(?s)^\[[0-9 :-]+\] \[LOGIN ATTEMPT\] From ([0-9.:]+) \| User: (.+)"
CLEAN_PASSWORD_PATTERN = r"(?s)^\[[0-9 :-]+\] \[PASSWORD ATTEMPT\] From ([0-9.:]+) \| Password: (.+)"
CLEAN_SHELL_PATTERN = r"(?s)^\[[0-9 :-]+\] \[SHELL COMMAND\] From ([0-9.:]+) \| Command: (.+)"

# A record that may open a connection, wherever in a text it stands.
OPENED_ENDPOINT = r"\[NEW CONNECTION\]: Port: [0-9]+ IP: ([0-9.:]+) "

# The header lines of end records, by reason ("clent" is how the honeypot spells it).
END_LINES = [
    ("limit", r"\A\[[0-9 :-]+\] \[MESSAGE LIMIT\] client ([0-9.:]+) already sent [0-9]+ messages\.\n"),
    ("closed", r"\A\[[0-9 :-]+\] \[CONNECTION CLOSED\] clent ([0-9.:]+) disconnected\n"),
    ("timeout", r"\A\[[0-9 :-]+\] \[CONNECTION TIMEOUT\] client ([0-9.:]+) did not respond\.\n"),
    ("error", r"\A\[[0-9 :-]+\] \[CONNECTION ERROR\] connection with client ([0-9.:]+) error\n"),
]

# A web address in a command: it ends at ASCII white space, a quote or a
# character that ends a shell word.
URL = r"(?i)https?://[^\t-\r '\"`;|&<>()]+"

# A failed geolocation is logged in place of the location fields.
GEO_FAILURE_PATTERN = (
    r"\[NEW CONNECTION\]: Port: ([0-9]+) IP: ([0-9.:]+) \| Unable to get ip location: ([^\n]*)"
)

# Error texts can carry an API token in a URL; its value is hidden. The value
# runs up to the next white space or "&".
TOKEN_VALUE = (
    r"(token=)[^\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000&]+"
)
TOKEN_REPLACEMENT = "$1<redacted>"

# The white-space characters that Python's str.strip() removes, which is how
# the honeypot trims what it receives: U+0009-U+000D, U+001C-U+001F, U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and
# U+3000.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_CLASS = r"[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# Well-formed UTF-8 byte sequences, written over the characters U+0000-U+00FF
# that a Latin-1 reading of the bytes gives.
UTF8_SEQUENCE = (
    r"[\x00-\x7f]"
    r"|[\xc2-\xdf][\x80-\xbf]"
    r"|\xe0[\xa0-\xbf][\x80-\xbf]"
    r"|[\xe1-\xec\xee\xef][\x80-\xbf]{2}"
    r"|\xed[\x80-\x9f][\x80-\xbf]"
    r"|\xf0[\x90-\xbf][\x80-\xbf]{2}"
    r"|[\xf1-\xf3][\x80-\xbf]{3}"
    r"|\xf4[\x80-\x8f][\x80-\xbf]{2}"
)

# Usernames that move the dialogue from login to password, compared after
# lower-casing.
ACCEPTED_USERNAMES = ["root", "admin", "user", "test", "oracle"]

# Dialogue phases and connection end reasons.
PHASE_LOGIN = "LOGIN"
PHASE_PASSWORD = "PASSWORD"
PHASE_SHELL = "SHELL"
END_LIMIT = "limit"
END_TIMEOUT = "timeout"
END_CLOSED = "closed"
END_ERROR = "error"

# Defaults of a sensor: the message limit, the idle timeout in seconds and
# the listening spec used when none is set or it cannot be read.
DEFAULT_MAX_MESSAGES = 20
IDLE_TIMEOUT_SECONDS = 30
DEFAULT_PORTS_SPEC = "23:telnet_ubuntu"
DEFAULT_PORT = 23
DEFAULT_PORT_PROFILE = "telnet_ubuntu"
FALLBACK_PROFILE = "default"

# Geolocation fields and the texts the honeypot prints for a missing key and
# for a JSON null.
GEO_KEYS = ["as_name", "as_domain", "country", "continent"]
GEO_MISSING = "Unknown"
GEO_NULL = "None"

# Names of the five stored tables, in export order.
TABLE_NAMES = ["attacker", "session", "loginattempt", "passwordattempt", "shellcommand"]
