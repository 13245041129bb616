"""Image embedding networks in ONNX files, such as a ResNet50 without its classification head."""

from __future__ import annotations

import numpy as np

_SESSIONS: dict[str, object] = {}  # one session per file in each Python worker


class OnnxEmbedder:
    """Run an ONNX image network on NHWC or NCHW input; the output is flattened per image."""

    def __init__(self, model_path: str, channels_first: bool = True):
        self.model_path = model_path
        self.channels_first = channels_first

    def __call__(self, tensors: np.ndarray) -> np.ndarray:
        import onnxruntime as ort

        session = _SESSIONS.get(self.model_path)
        if session is None:
            session = ort.InferenceSession(self.model_path, providers=["CPUExecutionProvider"])
            _SESSIONS[self.model_path] = session
        x = tensors.transpose(0, 3, 1, 2) if self.channels_first else tensors
        name = session.get_inputs()[0].name
        out = session.run(None, {name: x.astype(np.float32)})[0]
        return out.reshape(out.shape[0], -1)
