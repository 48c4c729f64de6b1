"""The MLlib pipeline of the top-video classifier."""
