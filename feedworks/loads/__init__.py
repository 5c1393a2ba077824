"""The standard load: validate, clean, encrypt and append a feed exactly once, with quarantine and replay."""
