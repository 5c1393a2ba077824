"""Default parameters for the built-in queries."""

# Publicly known encryption keys for the sample tables. Real keys are passed as arguments and are never stored in code.
SAMPLE_KEY = "sample-key-00001"
NEXT_SAMPLE_KEY = "sample-key-00002"

# The placeholder number that dealers enter for many different people, tokenized with the sample key.
PLACEHOLDER_TOKEN = "W9BH2nuzkz7vigtQgEPQdg=="

SUBSCRIBER_INDEXES = {
    "by_phone": ["phone_number"],
    "by_idcard": ["idcard"],
    "by_name_dob": ["fullname", "dob"],
}

FIRST_HALF_YEAR = tuple(f"2021{month:02d}" for month in range(1, 7))
SECOND_HALF_YEAR = tuple(f"2021{month:02d}" for month in range(7, 13))
