"""Speech: corpus preparation, transcription and evaluation."""
